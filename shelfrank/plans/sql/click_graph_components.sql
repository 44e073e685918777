-- The smallest item id spreads along the links until nothing changes.
-- uses: attributed_impressions
WITH RECURSIVE links AS (
    SELECT search_tokens, item_id
    FROM attributed_impressions
    WHERE clicked
    GROUP BY ALL
    HAVING count(DISTINCT query_id) >= 2
), labels AS (
    SELECT search_tokens, item_id, item_id AS smallest FROM links
    UNION ALL
    SELECT search_tokens, item_id, next_smallest
    FROM (SELECT *, least(min(smallest) OVER (PARTITION BY search_tokens),
                          min(smallest) OVER (PARTITION BY item_id)) AS next_smallest
          FROM labels)
    QUALIFY bool_or(next_smallest < smallest) OVER ()
), grouped AS (
    SELECT search_tokens, item_id, min(smallest) AS group_id FROM labels GROUP BY ALL
)
SELECT DISTINCT search_tokens, group_id,
       count(DISTINCT search_tokens) OVER (PARTITION BY group_id) AS group_strings,
       count(DISTINCT item_id) OVER (PARTITION BY group_id) AS group_items
FROM grouped
