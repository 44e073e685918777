WITH steps AS (
    SELECT lag(search_tokens) OVER in_session AS from_tokens, search_tokens AS to_tokens,
           lag(query_id) OVER in_session AS from_id, query_id AS to_id
    FROM search_queries
    WHERE search_tokens IS NOT NULL AND session_id IS NOT NULL AND NOT is_test
    WINDOW in_session AS (PARTITION BY session_id ORDER BY query_id)
)
SELECT from_tokens, to_tokens, count(*) AS rewrites,
       count(*) FILTER (from_id NOT IN (SELECT query_id FROM search_clicks)
                        AND to_id IN (SELECT query_id FROM search_clicks)) AS rescued,
       len(list_intersect(string_split(from_tokens, ','), string_split(to_tokens, ',')))
           / len(list_distinct(string_split(from_tokens || ',' || to_tokens, ','))) AS jaccard
FROM steps
WHERE from_tokens <> to_tokens
GROUP BY from_tokens, to_tokens
