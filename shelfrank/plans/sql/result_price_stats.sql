-- uses: product_impressions
SELECT query_id, count(*) AS distinct_items, count(price) AS priced_items,
       max(price) AS price_max, min(price) AS price_min, median(price) AS price_median,
       avg(price) AS price_mean, max(price) - min(price) AS price_range
FROM (SELECT DISTINCT query_id, item_id, price FROM product_impressions)
GROUP BY ALL
