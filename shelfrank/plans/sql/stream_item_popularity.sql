-- uses: item_popularity
SELECT item_id, n_views, n_clicks, n_purchases FROM item_popularity
