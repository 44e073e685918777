-- uses: event_combinations
SELECT query_id, row_pos, position, item_id, click_time, view_time, purchase_time,
       last_row AS rank_size, 1 - row_pos / nullif(last_row, 0) AS rank_score
FROM event_combinations
