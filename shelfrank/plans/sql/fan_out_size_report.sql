-- Counts the rows of the fan-out matrix itself.
-- uses: event_combinations, ranking_feature_matrix_fan_out
SELECT pair_rows::DOUBLE AS pair_rows, sum(shown)::BIGINT AS impressions,
       sum(written)::DOUBLE AS output_rows
FROM (SELECT query_id, item_id, count(*) AS pair_rows, count(DISTINCT position) AS shown
      FROM event_combinations GROUP BY ALL)
JOIN (SELECT query_id, item_id, count(*) AS written
      FROM ranking_feature_matrix_fan_out GROUP BY ALL) USING (query_id, item_id)
GROUP BY ALL
