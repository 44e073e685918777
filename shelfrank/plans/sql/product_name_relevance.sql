-- uses: keyword_impressions
WITH names AS (
    SELECT item_id,
           [trim(token, ' ') FOR token IN string_split(lower(name_tokens), ',')
            IF trim(token, ' ') != ''] AS name
    FROM products
    WHERE name_tokens IS NOT NULL
), held AS (
    SELECT item_id, token, count(*) AS repeats
    FROM (SELECT item_id, unnest(name) AS token FROM names)
    GROUP BY ALL
), asked AS (
    SELECT DISTINCT query_id, trim(unnest(string_split(lower(search_tokens), ',')), ' ') AS token
    FROM search_queries
), weighed AS (
    SELECT query_id, token,
           ln(1 + ((SELECT count(*) FROM names) - coalesce(holders, 0) + 0.5)
                  / (coalesce(holders, 0) + 0.5)) AS weight
    FROM asked
    LEFT JOIN (SELECT token, count(*) AS holders FROM held GROUP BY ALL) USING (token)
    WHERE token != ''
), scored AS (
    SELECT query_id, item_id,
           count(repeats)::INTEGER AS matched_tokens,
           coalesce(sum(weight) FILTER (repeats > 0), 0) / sum(weight) AS weight_covered,
           coalesce(sum(weight * repeats * 2.2 / (
               repeats + 1.2 * (0.25 + 0.75 * len(name) / (SELECT avg(len(name)) FROM names))
           )), 0) AS bm25
    FROM (SELECT DISTINCT query_id, item_id FROM keyword_impressions)
    JOIN names USING (item_id)
    LEFT JOIN weighed USING (query_id)
    LEFT JOIN held USING (item_id, token)
    GROUP BY query_id, item_id
)
SELECT query_id, item_id, matched_tokens, weight_covered, bm25,
       bm25 / nullif(max(bm25) OVER (PARTITION BY query_id), 0) AS relative_bm25
FROM (SELECT DISTINCT query_id, item_id FROM keyword_impressions)
LEFT JOIN scored USING (query_id, item_id)
