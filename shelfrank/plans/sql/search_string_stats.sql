-- uses: rated_searches
SELECT search_tokens, count(*) AS searches, query_size, count(qndcg) AS judged,
       avg(qndcg) AS avg_ndcg, avg(duration) AS avg_duration
FROM rated_searches
GROUP BY ALL
