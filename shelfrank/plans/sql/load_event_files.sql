-- uses: delivered_lines
SELECT file_id, line_no, kind, query_id, session_id, user_id, item_id, timeframe, event_date,
       order_number
FROM delivered_lines
JOIN (VALUES ('train-clicks.csv', 'click'), ('train-item-views.csv', 'view'),
             ('train-purchases.csv', 'purchase')) kinds (file_name, kind) USING (file_name)
WHERE fault IS NULL AND file_id IN (
    SELECT file_id FROM delivered_files
    QUALIFY row_number() OVER (PARTITION BY file_name, content ORDER BY delivered_at, file_id) = 1
)
