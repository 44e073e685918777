SELECT p.session_id, order_number, p.item_id, p.timeframe AS purchase_time, query_id, search_tokens,
       p.timeframe - c.timeframe AS delay_ms
FROM (SELECT *, row_number() OVER () AS purchase_no FROM purchases) p
LEFT JOIN (SELECT * FROM search_clicks JOIN search_queries USING (query_id)) c
       ON c.session_id = p.session_id AND c.item_id = p.item_id AND c.timeframe <= p.timeframe
QUALIFY row_number() OVER (PARTITION BY purchase_no ORDER BY c.timeframe DESC, query_id DESC) = 1
