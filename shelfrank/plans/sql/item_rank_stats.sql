-- uses: keyword_impressions
SELECT item_id, count(*) AS impressions, avg(rank_score) AS mean_rank, max(rank_score) AS max_rank,
       min(rank_score) AS min_rank, median(rank_score) AS median_rank
FROM keyword_impressions
WHERE is_test IS NOT TRUE
GROUP BY ALL
