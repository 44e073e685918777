-- uses: ranking_feature_matrix
WITH cells AS (
    SELECT query_id, relevance,
           unnest([*COLUMNS(* EXCLUDE (query_id, position, item_id, relevance))]) AS x,
           unnest(range(1, 31))::INT AS feature_no,
           unnest([
               'rank_score', 'rank_size', 'item_view_count', 'item_click_count',
               'item_purchase_count',
               'item_mean_rank', 'item_max_rank', 'item_min_rank', 'item_median_rank', 'price_log2',
               'jaccard', 'price_max', 'price_min', 'price_median', 'price_mean', 'price_range',
               'relative_price', 'category_share', 'term_item_clicks', 'item_unique_viewers',
               'attributed_viewers', 'attributed_buyers', 'term_avg_ndcg', 'term_avg_duration',
               'item_viewed_rank', 'product_name_size', 'query_size', 'session_queries',
               'session_avg_ndcg', 'session_avg_duration'
           ]) AS feature
    FROM ranking_feature_matrix
)
SELECT if(is_test, 'test', 'train') AS split, feature, feature_no, count(*) AS n_rows,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       stddev_pop(x) AS stddev_value,
       CASE WHEN min(x) < max(x) AND min(relevance) < max(relevance)
            THEN corr(x, relevance) END AS label_correlation
FROM cells
JOIN search_queries USING (query_id)
WHERE is_test IS NOT NULL
GROUP BY is_test, feature, feature_no
