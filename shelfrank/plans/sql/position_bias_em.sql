-- uses: attributed_impressions
WITH RECURSIVE state AS (
    SELECT 0 AS iteration, search_tokens, item_id, position, clicked, 0.5::DOUBLE AS e,
           0.5::DOUBLE AS a
    FROM attributed_impressions
    WHERE NOT is_test
    UNION ALL
    SELECT iteration + 1, search_tokens, item_id, position, clicked,
           avg(if(clicked, 1, e * (1 - a) / (1 - e * a))) OVER (PARTITION BY position),
           avg(if(clicked, 1, a * (1 - e) / (1 - e * a))) OVER (PARTITION BY search_tokens, item_id)
    FROM state
    WHERE iteration < 10
)
SELECT position, count(*) AS impressions, count(*) FILTER (clicked) AS clicked_impressions,
       max(e) AS examination
FROM state
WHERE iteration = 10
GROUP BY ALL
