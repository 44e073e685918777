-- uses: event_combinations
SELECT item_id, count(DISTINCT [viewer]) AS viewers, count(DISTINCT [buyer]) AS buyers
FROM event_combinations
GROUP BY ALL
