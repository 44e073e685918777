-- uses: search_lists
SELECT query_id, position::INT AS position, item_id, session_id, event_date, search_tokens, is_test,
       (len(ids) - 1)::INT AS rank_size,
       1 - position / nullif(len(ids) - 1, 0) AS rank_score
FROM (SELECT *, unnest(ids) AS item_id, unnest(range(len(ids))) AS position FROM search_lists)
WHERE search_tokens IS NOT NULL
