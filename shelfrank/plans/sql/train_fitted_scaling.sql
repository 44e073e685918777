-- uses: rated_searches
WITH cells AS (
    SELECT query_id, is_test, unnest(['duration', 'qndcg', 'query_size']) AS feature,
           unnest([duration::DOUBLE, qndcg, query_size]) AS x
    FROM rated_searches
), filled AS (
    SELECT * REPLACE (coalesce(x, avg(x) FILTER (NOT is_test) OVER (PARTITION BY feature) / 2) AS x)
    FROM cells
), scaled AS (
    SELECT query_id, is_test, feature, coalesce((x - low) / if(high = low, 1, high - low), 0) AS x
    FROM filled
    LEFT JOIN (SELECT feature, min(x) AS low, max(x) AS high
               FROM filled WHERE NOT is_test GROUP BY ALL)
         USING (feature)
)
SELECT query_id, is_test, max(x) FILTER (feature = 'duration') AS duration_scaled,
       max(x) FILTER (feature = 'qndcg') AS qndcg_scaled,
       max(x) FILTER (feature = 'query_size') AS query_size_scaled
FROM scaled
GROUP BY ALL
