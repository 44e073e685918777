-- uses: impression_features, product_features, category_share, item_features, item_viewed_rank
-- uses: term_item_event_counts, query_features
WITH features AS (
    SELECT query_id, position, item_id, relevance, rank_score, rank_size,
           item_view_count, item_click_count, item_purchase_count,
           coalesce(item_mean_rank, avg(item_mean_rank) OVER () / 2) AS item_mean_rank,
           coalesce(item_max_rank, avg(item_max_rank) OVER () / 2) AS item_max_rank,
           coalesce(item_min_rank, avg(item_min_rank) OVER () / 2) AS item_min_rank,
           coalesce(item_median_rank, avg(item_median_rank) OVER () / 2) AS item_median_rank,
           price_log2, jaccard, price_max, price_min, price_median, price_mean, price_range,
           relative_price, category_share, term_item_clicks, item_unique_viewers,
           attributed_viewers, attributed_buyers, term_avg_ndcg, term_avg_duration,
           coalesce(item_viewed_rank, avg(item_viewed_rank) OVER () * 5) AS item_viewed_rank,
           product_name_size, query_size, session_queries, session_avg_ndcg, session_avg_duration
    FROM impression_features
    JOIN search_queries USING (query_id)
    JOIN query_features USING (query_id)
    LEFT JOIN product_features USING (query_id, item_id)
    LEFT JOIN category_share shares USING (query_id, item_id)
    LEFT JOIN item_features USING (item_id)
    LEFT JOIN item_viewed_rank viewed USING (item_id)
    LEFT JOIN term_item_event_counts USING (search_tokens, item_id)
)
SELECT coalesce(COLUMNS(*), 0) FROM features
