-- uses: products_as_shown
SELECT query_id, item_id, listed, valid_from, price_log2,
       if(named IS NULL, NULL,
          len(list_intersect(asked, named)) / len(list_distinct(asked || named))) AS jaccard,
       len(named)::INT AS product_name_size,
       1 - price_log2 / nullif(max(price_log2) OVER (PARTITION BY query_id), 0) AS relative_price
FROM (
    SELECT *, string_split(search_tokens, ',') AS asked, string_split(name_tokens, ',') AS named
    FROM products_as_shown
)
