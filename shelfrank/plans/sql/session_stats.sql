-- uses: rated_searches
SELECT session_id, count(*) AS searches, avg(qndcg) AS avg_ndcg, avg(duration) AS avg_duration
FROM rated_searches
WHERE session_id IS NOT NULL
GROUP BY ALL
