-- uses: point_in_time_feature_matrix
SELECT coalesce(strftime(q.event_date, '%Y-%m-%d'), 'undated') AS event_day, m.*
FROM point_in_time_feature_matrix m JOIN search_queries q USING (query_id)
