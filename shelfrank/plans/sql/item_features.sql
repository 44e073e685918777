-- uses: item_popularity, item_rank_stats
SELECT item_id,
       (n_views - min(n_views) OVER ())
           / coalesce(nullif(max(n_views) OVER () - min(n_views) OVER (), 0), 1)
           AS item_view_count,
       (n_clicks - min(n_clicks) OVER ())
           / coalesce(nullif(max(n_clicks) OVER () - min(n_clicks) OVER (), 0), 1)
           AS item_click_count,
       (n_purchases - min(n_purchases) OVER ())
           / coalesce(nullif(max(n_purchases) OVER () - min(n_purchases) OVER (), 0), 1)
           AS item_purchase_count,
       (unique_viewers - min(unique_viewers) OVER ())
           / coalesce(nullif(max(unique_viewers) OVER () - min(unique_viewers) OVER (), 0), 1)
           AS item_unique_viewers,
       mean_rank AS item_mean_rank, max_rank AS item_max_rank,
       min_rank AS item_min_rank, median_rank AS item_median_rank
FROM item_popularity
JOIN item_rank_stats USING (item_id)
WHERE n_views > 0 AND n_clicks > 0 AND n_purchases > 0
