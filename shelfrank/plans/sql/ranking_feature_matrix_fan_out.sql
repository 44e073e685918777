-- Two of the joins are many-to-many, which is where the copies come from.
-- uses: event_combinations, impression_features, product_features, item_features, query_features
WITH ranked AS (
    SELECT *, 1 - row_pos / nullif(last_row, 0) AS rank_score,
           (last_row - min(last_row) OVER ())
               / coalesce(nullif(max(last_row) OVER () - min(last_row) OVER (), 0), 1)
               AS rank_size
    FROM event_combinations
), ranks AS (
    SELECT item_id, avg(rank_score) AS item_mean_rank, max(rank_score) AS item_max_rank,
           min(rank_score) AS item_min_rank, median(rank_score) AS item_median_rank
    FROM ranked WHERE is_test IS NOT TRUE GROUP BY ALL
), items AS (
    SELECT ranks.*, item_view_count, item_click_count, item_purchase_count, item_unique_viewers
    FROM item_features JOIN ranks USING (item_id)
), viewed AS (
    SELECT item_id, avg(rank_score) AS item_viewed_rank
    FROM ranked WHERE view_time IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT query_id, item_id,
           count(*) OVER (PARTITION BY query_id, category_id)
               / count(*) OVER (PARTITION BY query_id) AS category_share
    FROM ranked JOIN product_categories USING (item_id)
), pair_clicks AS (
    SELECT query_id, item_id,
           (n - min(n) OVER ())
               / coalesce(nullif(max(n) OVER () - min(n) OVER (), 0), 1)
               AS term_item_clicks
    FROM (SELECT *, count(click_time) OVER (PARTITION BY search_tokens, item_id) AS n
          FROM ranked WHERE session_id IS NOT NULL)
), features AS (
    SELECT query_id, row_pos, item_id, relevance, rank_score, rank_size,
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
    FROM ranked
    JOIN (SELECT * EXCLUDE (rank_score, rank_size) FROM impression_features)
         USING (query_id, position, item_id)
    JOIN query_features USING (query_id)
    JOIN pair_clicks USING (query_id, item_id)
    LEFT JOIN shares USING (query_id, item_id)
    LEFT JOIN product_features USING (query_id, item_id)
    LEFT JOIN items USING (item_id)
    LEFT JOIN viewed USING (item_id)
)
SELECT coalesce(COLUMNS(*), 0) FROM features
