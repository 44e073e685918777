-- uses: delivered_lines
SELECT file_id, line_no, query_id, session_id, duration, event_date, search_tokens, result_items,
       is_test
FROM delivered_lines
WHERE file_name = 'train-queries.csv' AND fault IS NULL
