WITH RECURSIVE moves AS (
    SELECT lag(item_id) OVER (PARTITION BY session_id ORDER BY timeframe, item_id) AS source,
           item_id AS target
    FROM item_views
    WHERE session_id IS NOT NULL
    QUALIFY source <> target
), items AS (
    SELECT item_id, count(*) OVER () AS n,
           (SELECT count(*) FROM moves WHERE target = item_id) AS moves_in,
           (SELECT count(*) FROM moves WHERE source = item_id) AS moves_out
    FROM (SELECT DISTINCT item_id FROM item_views)
), scores AS (
    SELECT 0 AS iteration, item_id, n, moves_in, moves_out, 1 / n AS score FROM items
    UNION ALL
    SELECT iteration + 1, item_id, n, moves_in, moves_out,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT target, sum(score / moves_out) AS received
               FROM moves JOIN scores ON source = item_id GROUP BY target) ON target = item_id
    WHERE iteration < 10
)
SELECT item_id, moves_in, moves_out, score FROM scores WHERE iteration = 10
