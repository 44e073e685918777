-- Keyword searches with their length and their quality score, null if unknown.
SELECT s.*, len(string_split(search_tokens, ','))::INT AS query_size,
       CASE WHEN NOT isnan(q.qndcg) THEN q.qndcg END AS qndcg
FROM search_queries s
LEFT JOIN query_quality q USING (query_id)
WHERE search_tokens IS NOT NULL
