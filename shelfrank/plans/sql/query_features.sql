-- uses: rated_searches, search_string_stats, session_stats
WITH by_string AS (
    SELECT query_id, session_id, query_size,
           coalesce(avg_ndcg, avg(avg_ndcg) OVER () / 2) AS term_avg_ndcg,
           coalesce(avg_duration, avg(avg_duration) OVER () / 2) AS term_duration
    FROM rated_searches
    JOIN search_string_stats USING (search_tokens, query_size)
), by_session AS (
    SELECT session_id, searches, coalesce(avg_ndcg, avg(avg_ndcg) OVER () / 2) AS ndcg, avg_duration
    FROM session_stats
)
SELECT query_id, term_avg_ndcg,
       (term_duration - min(term_duration) OVER ())
           / coalesce(nullif(max(term_duration) OVER () - min(term_duration) OVER (), 0), 1)
           AS term_avg_duration,
       (query_size - min(query_size) OVER ())
           / coalesce(nullif(max(query_size) OVER () - min(query_size) OVER (), 0), 1)
           AS query_size,
       (searches - min(searches) OVER ())
           / coalesce(nullif(max(searches) OVER () - min(searches) OVER (), 0), 1)
           AS session_queries,
       (ndcg - min(ndcg) OVER ())
           / coalesce(nullif(max(ndcg) OVER () - min(ndcg) OVER (), 0), 1)
           AS session_avg_ndcg,
       (avg_duration - min(avg_duration) OVER ())
           / coalesce(nullif(max(avg_duration) OVER () - min(avg_duration) OVER (), 0), 1)
           AS session_avg_duration
FROM by_string
JOIN by_session USING (session_id)
