-- uses: attributed_impressions
SELECT query_id, sum((2 ^ judgment - 1) / log2(position + 2)) AS dcg,
       sum((2 ^ judgment - 1) / log2(ideal_place + 1)) AS ideal_dcg,
       dcg / nullif(ideal_dcg, 0) AS ndcg
FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY judgment DESC) AS ideal_place
    FROM attributed_impressions
    WHERE NOT is_test
)
GROUP BY query_id
