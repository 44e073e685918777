-- uses: attributed_impressions
SELECT item_id, count(*) AS viewed_impressions, avg(rank_score) AS item_viewed_rank
FROM attributed_impressions
WHERE viewed
GROUP BY ALL
