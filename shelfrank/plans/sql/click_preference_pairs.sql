-- uses: keyword_impressions
WITH standing AS (
    SELECT query_id, search_tokens, item_id, min(position) AS place, count(timeframe) > 0 AS clicked
    FROM keyword_impressions LEFT JOIN search_clicks USING (query_id, item_id)
    WHERE NOT is_test
    GROUP BY 1, 2, 3
), preferences AS (
    SELECT a.search_tokens, a.item_id AS preferred_item_id, b.item_id AS skipped_item_id,
           count(*) AS searches
    FROM standing a JOIN standing b USING (query_id)
    WHERE a.clicked AND NOT b.clicked AND b.place < a.place
    GROUP BY 1, 2, 3
)
SELECT p.*, coalesce(o.searches, 0) AS opposing_searches
FROM preferences p
LEFT JOIN preferences o
    ON o.search_tokens = p.search_tokens
    AND o.preferred_item_id = p.skipped_item_id AND o.skipped_item_id = p.preferred_item_id
