-- uses: search_lists
SELECT search_tokens, item_id, count(*) AS n_clicks
FROM (SELECT DISTINCT * FROM search_clicks)
JOIN search_lists USING (query_id)
WHERE search_tokens IS NOT NULL AND list_contains(ids, item_id)
GROUP BY ALL
