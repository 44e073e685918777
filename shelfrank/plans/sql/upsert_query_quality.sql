-- uses: delivered_lines, rated_searches
WITH latest AS (
    SELECT * FROM delivered_lines
    WHERE file_name = 'ndcg_test.csv' AND fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY query_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT s.search_tokens, count(file_id) AS touched_searches, avg(s.qndcg) AS old_avg_ndcg,
       avg(CASE WHEN file_id IS NULL THEN s.qndcg ELSE latest.qndcg END) AS new_avg_ndcg
FROM rated_searches s
LEFT JOIN latest USING (query_id)
GROUP BY ALL
HAVING count(file_id) > 0
