-- uses: delivered_lines, keyword_impressions
WITH latest AS (
    SELECT *,
           list_filter(string_split(result_items, ','),
               lambda x: regexp_full_match(x, '[0-9]{1,18}')) AS ids
    FROM delivered_lines
    WHERE file_name = 'train-queries.csv' AND fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY query_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT query_id, unnest(range(len(ids)))::INT AS position, unnest(ids)::BIGINT AS item_id,
       session_id, file_id
FROM latest
WHERE search_tokens IS NOT NULL
UNION ALL
SELECT query_id, position, item_id, session_id, NULL
FROM keyword_impressions
ANTI JOIN latest USING (query_id)
