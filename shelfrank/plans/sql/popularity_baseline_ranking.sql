-- uses: keyword_impressions, item_popularity
SELECT query_id,
       string_agg(
           item_id::VARCHAR, ','
           ORDER BY coalesce(n_purchases, 0) DESC, coalesce(n_clicks, 0) DESC,
                    coalesce(n_views, 0) DESC, first_position
       ) AS ranked_items,
       count(*)::INT AS n_items
FROM (SELECT query_id, item_id, min(position) AS first_position
      FROM keyword_impressions WHERE is_test GROUP BY ALL)
LEFT JOIN item_popularity USING (item_id)
GROUP BY query_id
