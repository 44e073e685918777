-- uses: attributed_impressions, product_impressions, item_popularity
WITH keyed AS (
    SELECT query_id, position, clicked,
           unnest(['shown', 'views', 'purchases', 'price', 'jaccard']) AS feature,
           unnest([0, -coalesce(p.n_views, 0), -coalesce(p.n_purchases, 0), price, -jaccard])
               AS sort_key
    FROM attributed_impressions a
    JOIN product_impressions USING (query_id, position, item_id)
    LEFT JOIN item_popularity p USING (item_id)
    WHERE NOT a.is_test
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY query_id, feature ORDER BY sort_key NULLS LAST, position)
               AS place,
           row_number() OVER (PARTITION BY query_id, feature ORDER BY clicked DESC) AS ideal
    FROM keyed
), scores AS (
    SELECT query_id, feature,
           sum((place <= 10)::INT / log2(place + 1)) / sum((ideal <= 10)::INT / log2(ideal + 1))
               AS ndcg
    FROM placed
    WHERE clicked
    GROUP BY ALL
)
SELECT feature, count(ndcg) AS searches, avg(ndcg) AS mean_ndcg
FROM (SELECT unnest(['shown', 'views', 'purchases', 'price', 'jaccard']) AS feature)
LEFT JOIN scores USING (feature)
GROUP BY ALL
