-- uses: keyword_impressions, popularity_baseline_ranking, position_bias_em
WITH test_items AS (
    SELECT query_id, item_id, min(position) AS shown, count(timeframe) > 0 AS clicked
    FROM keyword_impressions
    LEFT JOIN (FROM search_clicks UNION ALL FROM withheld_clicks) USING (query_id, item_id)
    WHERE is_test
    GROUP BY 1, 2
), moves AS (
    SELECT 'views' AS ranking, t.*,
           row_number() OVER (PARTITION BY query_id ORDER BY coalesce(n, 0) DESC, item_id) - 1
               AS new
    FROM test_items t
    LEFT JOIN (SELECT item_id, count(*) AS n FROM item_views GROUP BY 1) USING (item_id)
    UNION ALL
    SELECT 'popularity', t.*, list_position(string_split(ranked_items, ','), item_id::VARCHAR) - 1
    FROM test_items t JOIN popularity_baseline_ranking USING (query_id)
), estimates AS (
    SELECT ranking, query_id, count(*) FILTER (clicked) AS n,
           sum(if(clicked, e[least(new + 1, len(e))] / e[least(shown + 1, len(e))], 0)) AS estimate
    FROM moves,
         (SELECT coalesce(list(examination ORDER BY position), [1]) AS e FROM position_bias_em)
    GROUP BY 1, 2
)
SELECT ranking, count(query_id) AS searches, coalesce(sum(n), 0)::BIGINT AS clicked_items,
       coalesce(sum(estimate), 0) AS estimated_clicks, avg(estimate - n) AS mean_gain,
       stddev_samp(estimate - n) / sqrt(count(query_id)) AS std_error
FROM (VALUES ('views'), ('popularity')) AS names(ranking) LEFT JOIN estimates USING (ranking)
GROUP BY 1
