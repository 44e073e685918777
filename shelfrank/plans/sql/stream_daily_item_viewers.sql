SELECT event_date, item_id, count(*) AS n_views, count(DISTINCT [user_id]) AS unique_viewers
FROM item_views
WHERE event_date IS NOT NULL
GROUP BY ALL
