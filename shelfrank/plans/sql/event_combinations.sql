-- Impressions joined to the raw logs, and ranked afterwards.
-- uses: keyword_impressions
SELECT i.* EXCLUDE (rank_size, rank_score),
       c.timeframe AS click_time, v.timeframe AS view_time, p.timeframe AS purchase_time,
       v.user_id AS viewer, p.user_id AS buyer,
       row_number() OVER (
           PARTITION BY i.query_id ORDER BY position, c.timeframe, v.timeframe, p.timeframe
       ) - 1 AS row_pos,
       count(*) OVER (PARTITION BY i.query_id) - 1 AS last_row
FROM keyword_impressions i
LEFT JOIN search_clicks c ON c.query_id = i.query_id AND c.item_id = i.item_id
LEFT JOIN item_views v ON v.session_id IS NOT DISTINCT FROM i.session_id AND v.item_id = i.item_id
LEFT JOIN purchases p ON p.session_id IS NOT DISTINCT FROM i.session_id AND p.item_id = i.item_id
