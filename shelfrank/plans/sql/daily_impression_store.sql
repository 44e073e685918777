-- uses: attributed_impressions
SELECT coalesce(event_date::VARCHAR, 'undated') AS event_day,
       count(DISTINCT query_id) AS searches, count(*) AS impressions,
       count(*) FILTER (relevance = 1) AS relevance_1,
       count(*) FILTER (relevance = 2) AS relevance_2
FROM attributed_impressions
GROUP BY ALL
