-- uses: keyword_impressions
WITH shown AS (
    SELECT DISTINCT item_id, event_date FROM keyword_impressions WHERE event_date IS NOT NULL
), events AS (
    SELECT item_id, event_date, user_id, 'view' AS kind FROM item_views
    UNION ALL
    SELECT item_id, event_date, user_id, 'purchase' FROM purchases
)
SELECT s.item_id, s.event_date, count(*) FILTER (kind = 'view') AS n_views,
       count(*) FILTER (kind = 'purchase') AS n_purchases,
       count(DISTINCT [user_id]) FILTER (kind = 'view') AS unique_viewers
FROM shown s
LEFT JOIN events e
       ON e.item_id = s.item_id AND e.event_date BETWEEN s.event_date - 7 AND s.event_date - 1
GROUP BY ALL
