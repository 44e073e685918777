-- Impressions with their search's context, their events and their labels.
-- uses: keyword_impressions
SELECT i.*,
       coalesce(c.n, 0) AS n_clicks, coalesce(v.n, 0) AS n_views, coalesce(p.n, 0) AS n_purchases,
       c.first_time AS click_time, v.first_time AS view_time, p.first_time AS purchase_time,
       n_clicks > 0 AS clicked, n_views > 0 AS viewed, n_purchases > 0 AS purchased,
       CASE WHEN clicked OR viewed THEN 1 WHEN purchased THEN 2 ELSE 0 END AS relevance,
       CASE WHEN clicked THEN 1 WHEN purchased THEN 2 ELSE 0 END AS judgment
FROM keyword_impressions i
LEFT JOIN (SELECT query_id, item_id, count(*) AS n, min(timeframe) AS first_time
           FROM search_clicks GROUP BY ALL) c
       ON c.query_id = i.query_id AND c.item_id = i.item_id
LEFT JOIN (SELECT session_id, item_id, count(*) AS n, min(timeframe) AS first_time
           FROM item_views GROUP BY ALL) v
       ON v.session_id IS NOT DISTINCT FROM i.session_id AND v.item_id = i.item_id
LEFT JOIN (SELECT session_id, item_id, count(*) AS n, min(timeframe) AS first_time
           FROM purchases GROUP BY ALL) p
       ON p.session_id IS NOT DISTINCT FROM i.session_id AND p.item_id = i.item_id
