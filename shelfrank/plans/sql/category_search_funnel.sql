-- uses: attributed_impressions
SELECT category_id, count(DISTINCT query_id) AS searches, count(*) AS impressions,
       count(*) FILTER (clicked) AS clicked_impressions,
       count(*) FILTER (viewed) AS viewed_impressions,
       count(*) FILTER (purchased) AS purchased_impressions,
       count(*) FILTER (clicked AND purchased) / nullif(clicked_impressions, 0) AS conversion_rate
FROM attributed_impressions
JOIN (SELECT DISTINCT * FROM product_categories) USING (item_id)
WHERE NOT is_test
GROUP BY category_id
