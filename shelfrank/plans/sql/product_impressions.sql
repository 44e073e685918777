-- Impressions with their product's price, null if unknown, and its name's length and similarity.
-- uses: keyword_impressions
SELECT i.*,
       CASE WHEN NOT isnan(price_log2) THEN price_log2 END AS price,
       len(string_split(name_tokens, ',')) AS name_size,
       len(list_intersect(string_split(search_tokens, ','), string_split(name_tokens, ',')))
           / len(list_distinct(string_split(search_tokens || ',' || name_tokens, ','))) AS jaccard
FROM keyword_impressions i
LEFT JOIN products USING (item_id)
