-- uses: attributed_impressions
SELECT query_id, position, item_id, n_clicks, n_views, n_purchases,
       click_time, view_time, purchase_time, relevance, judgment
FROM attributed_impressions
