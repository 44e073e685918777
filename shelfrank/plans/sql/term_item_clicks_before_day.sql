-- uses: attributed_impressions
SELECT i.query_id, i.position, i.item_id,
       coalesce(sum(h.impressions), 0)::BIGINT AS prior_impressions,
       coalesce(sum(h.clicks), 0)::BIGINT AS prior_clicks
FROM attributed_impressions i
LEFT JOIN (SELECT search_tokens, item_id, event_date, count(*) AS impressions,
                  sum(n_clicks) AS clicks
           FROM attributed_impressions GROUP BY ALL) h
       ON h.search_tokens = i.search_tokens AND h.item_id = i.item_id
           AND h.event_date < i.event_date
GROUP BY ALL
