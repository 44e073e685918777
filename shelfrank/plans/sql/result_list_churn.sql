-- uses: keyword_impressions
WITH shares AS (
    SELECT search_tokens, event_date, item_id,
           sum(1 / log2(position + 2))
               / sum(sum(1 / log2(position + 2))) OVER (PARTITION BY search_tokens, event_date)
               AS share
    FROM keyword_impressions
    GROUP BY search_tokens, event_date, item_id
), days AS (
    SELECT search_tokens, event_date,
           lag(event_date) OVER (PARTITION BY search_tokens ORDER BY event_date) AS previous_date,
           count(DISTINCT query_id) AS searches
    FROM keyword_impressions
    WHERE event_date IS NOT NULL
    GROUP BY search_tokens, event_date
), both_days AS (
    SELECT d.*, s.item_id,
           coalesce(sum(share) FILTER (s.event_date = d.event_date), 0) AS later,
           coalesce(sum(share) FILTER (s.event_date = d.previous_date), 0) AS earlier
    FROM days d
    JOIN shares s
      ON s.search_tokens = d.search_tokens AND s.event_date IN (d.event_date, d.previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT search_tokens, event_date, previous_date, searches,
       count(*) FILTER (later > 0) AS items,
       count(*) FILTER (earlier = 0) AS new_items,
       count(*) FILTER (later = 0) AS dropped_items,
       sum(abs(later - earlier)) / 2 AS churn
FROM both_days
GROUP BY ALL
