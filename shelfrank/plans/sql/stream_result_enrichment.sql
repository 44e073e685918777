-- uses: product_impressions
SELECT query_id, position, item_id, rank_score, jaccard,
       1 - price / nullif(max(price) OVER (PARTITION BY query_id), 0) AS relative_price
FROM product_impressions
