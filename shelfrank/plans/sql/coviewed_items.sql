WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS sessions
    FROM (SELECT DISTINCT item_id, session_id FROM item_views WHERE session_id IS NOT NULL)
), related AS (
    SELECT a.item_id, b.item_id AS related_item_id, count(*) AS shared_sessions,
           count(*) / (min(a.sessions) + min(b.sessions) - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.session_id = b.session_id AND a.item_id != b.item_id
    GROUP BY 1, 2
    HAVING count(*) >= 2
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, related_item_id)::INT
           AS related_rank,
       related_item_id, shared_sessions, jaccard
FROM related
QUALIFY related_rank <= 10
