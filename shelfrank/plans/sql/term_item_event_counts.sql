-- uses: attributed_impressions
SELECT *,
       (n_clicks - min(n_clicks) OVER ())
           / coalesce(nullif(max(n_clicks) OVER () - min(n_clicks) OVER (), 0), 1)
           AS term_item_clicks,
       (n_views - min(n_views) OVER ())
           / coalesce(nullif(max(n_views) OVER () - min(n_views) OVER (), 0), 1)
           AS term_item_views,
       (n_purchases - min(n_purchases) OVER ())
           / coalesce(nullif(max(n_purchases) OVER () - min(n_purchases) OVER (), 0), 1)
           AS term_item_purchases
FROM (
    SELECT search_tokens, item_id, sum(n_clicks)::BIGINT AS n_clicks,
           sum(n_views)::BIGINT AS n_views, sum(n_purchases)::BIGINT AS n_purchases
    FROM attributed_impressions
    WHERE session_id IS NOT NULL
    GROUP BY ALL
)
