-- uses: product_impressions, result_price_stats
SELECT query_id, item_id,
       (price - min(price) OVER ())
           / coalesce(nullif(max(price) OVER () - min(price) OVER (), 0), 1)
           AS price_log2,
       jaccard,
       (price_max - min(price_max) OVER ())
           / coalesce(nullif(max(price_max) OVER () - min(price_max) OVER (), 0), 1)
           AS price_max,
       (price_min - min(price_min) OVER ())
           / coalesce(nullif(max(price_min) OVER () - min(price_min) OVER (), 0), 1)
           AS price_min,
       (price_median - min(price_median) OVER ())
           / coalesce(nullif(max(price_median) OVER () - min(price_median) OVER (), 0), 1)
           AS price_median,
       (price_mean - min(price_mean) OVER ())
           / coalesce(nullif(max(price_mean) OVER () - min(price_mean) OVER (), 0), 1)
           AS price_mean,
       (price_range - min(price_range) OVER ())
           / coalesce(nullif(max(price_range) OVER () - min(price_range) OVER (), 0), 1)
           AS price_range,
       1 - price / nullif(stats.price_max, 0) AS relative_price,
       (name_size - min(name_size) OVER ())
           / coalesce(nullif(max(name_size) OVER () - min(name_size) OVER (), 0), 1)
           AS product_name_size
FROM (SELECT DISTINCT query_id, item_id, price, jaccard, name_size FROM product_impressions)
JOIN result_price_stats stats USING (query_id)
