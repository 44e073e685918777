-- uses: attributed_impressions
WITH placed AS (
    SELECT *, position + 1 AS place,
           count(*) FILTER (clicked) OVER (PARTITION BY query_id ORDER BY position) AS hits
    FROM attributed_impressions
    WHERE NOT is_test
), searches AS (
    SELECT query_id, event_date, coalesce(max(1 / place) FILTER (clicked), 0) AS reciprocal_rank,
           coalesce(avg(hits / place) FILTER (clicked), 0) AS average_precision,
           count(*) FILTER (clicked AND place <= 10) / 10 AS top_ten
    FROM placed
    GROUP BY ALL
)
SELECT coalesce(event_date::VARCHAR, 'undated') AS event_day, count(*) AS searches,
       avg(reciprocal_rank) AS mrr, avg(average_precision) AS mean_avg_precision,
       avg(top_ten) AS precision_at_10
FROM searches
GROUP BY ALL
