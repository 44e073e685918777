SELECT item_id, coalesce(v.n, 0) AS n_views, coalesce(c.n, 0) AS n_clicks,
       coalesce(p.n, 0) AS n_purchases, coalesce(v.users, 0) AS unique_viewers
FROM (SELECT item_id, count(*) AS n, count(DISTINCT [user_id]) AS users
      FROM item_views GROUP BY ALL) v
FULL JOIN (SELECT item_id, count(*) AS n FROM search_clicks GROUP BY ALL) c USING (item_id)
FULL JOIN (SELECT item_id, count(*) AS n FROM purchases GROUP BY ALL) p USING (item_id)
