-- uses: keyword_impressions
WITH strings AS (
    SELECT search_tokens, len(tokens) AS string_size, unnest(tokens) AS token
    FROM (SELECT search_tokens, list_distinct(string_split(search_tokens, ',')) AS tokens
          FROM search_queries GROUP BY search_tokens)
), names AS (
    SELECT item_id, len(tokens) AS name_size, unnest(tokens) AS token
    FROM (SELECT item_id, list_distinct(string_split(name_tokens, ',')) AS tokens FROM products)
), pairs AS (
    SELECT search_tokens, item_id, count(*) / (string_size + name_size - count(*)) AS jaccard
    FROM strings
    JOIN names USING (token)
    GROUP BY search_tokens, item_id, string_size, name_size
)
SELECT search_tokens,
       row_number() OVER (PARTITION BY search_tokens ORDER BY jaccard DESC, item_id)::INT
           AS match_rank,
       item_id, jaccard,
       EXISTS (FROM keyword_impressions i
               WHERE i.search_tokens = pairs.search_tokens AND i.item_id = pairs.item_id)
                   AS ever_shown
FROM pairs
WHERE jaccard >= 0.5
QUALIFY match_rank <= 10
