-- uses: attributed_impressions, item_attributed_users
SELECT query_id, position, item_id, relevance, rank_score,
       (rank_size - min(rank_size) OVER ())
           / coalesce(nullif(max(rank_size) OVER () - min(rank_size) OVER (), 0), 1)
           AS rank_size,
       (viewers - min(viewers) OVER ())
           / coalesce(nullif(max(viewers) OVER () - min(viewers) OVER (), 0), 1)
           AS attributed_viewers,
       (buyers - min(buyers) OVER ())
           / coalesce(nullif(max(buyers) OVER () - min(buyers) OVER (), 0), 1)
           AS attributed_buyers
FROM attributed_impressions
JOIN item_attributed_users USING (item_id)
