-- uses: keyword_impressions
WITH shown AS (
    SELECT * FROM keyword_impressions
    LEFT JOIN (
        SELECT session_id, min(user_id) AS user_id
        FROM (FROM item_views UNION ALL BY NAME FROM purchases) GROUP BY ALL
    ) USING (session_id)
), assigned AS (
    SELECT DISTINCT * FROM product_categories
), by_category AS (
    SELECT query_id, position, own.category_id, count(*) AS n
    FROM shown s
    JOIN assigned own ON own.item_id = s.item_id
    JOIN item_views v ON v.user_id = s.user_id AND v.event_date < s.event_date
    JOIN assigned seen ON seen.item_id = v.item_id AND seen.category_id = own.category_id
    GROUP BY ALL
)
SELECT query_id, position, item_id, user_id,
       (SELECT count(*) FROM item_views e
        WHERE e.user_id = s.user_id AND e.item_id = s.item_id AND e.event_date < s.event_date)
           AS prior_views,
       (SELECT count(*) FROM purchases e
        WHERE e.user_id = s.user_id AND e.item_id = s.item_id AND e.event_date < s.event_date)
           AS prior_purchases,
       (SELECT coalesce(max(n), 0) FROM by_category c
        WHERE c.query_id = s.query_id AND c.position = s.position) AS prior_category_views
FROM shown s
