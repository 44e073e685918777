-- uses: keyword_impressions
WITH shown AS (
    SELECT item_id, rank_score, coalesce(strftime(event_date, '%Y-%m'), '') AS month_name
    FROM keyword_impressions
    WHERE is_test IS NOT TRUE
)
SELECT coalesce(nullif(b.month_name, ''), 'undated') AS batch, b.item_id, count(*) AS impressions,
       avg(rank_score) AS mean_rank, max(rank_score) AS max_rank, min(rank_score) AS min_rank,
       median(rank_score) AS median_rank
FROM (SELECT DISTINCT item_id, month_name FROM shown) b
JOIN shown ON shown.item_id = b.item_id AND shown.month_name <= b.month_name
GROUP BY ALL
