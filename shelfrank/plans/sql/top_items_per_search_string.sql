-- uses: attributed_impressions
SELECT search_tokens,
       row_number() OVER (
           PARTITION BY search_tokens ORDER BY clicked_impressions DESC, impressions, item_id
       )::INT AS item_rank,
       item_id, clicked_impressions, impressions, mean_position
FROM (
    SELECT search_tokens, item_id, count(*) FILTER (clicked) AS clicked_impressions,
           count(*) AS impressions, avg(position) AS mean_position
    FROM attributed_impressions
    WHERE NOT is_test
    GROUP BY ALL
)
WHERE clicked_impressions > 0
QUALIFY item_rank <= 10
