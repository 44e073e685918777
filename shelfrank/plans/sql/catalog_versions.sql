-- uses: delivered_lines
WITH stated AS (
    SELECT item_id, delivered_at::DATE + 1 AS valid_from, price_log2, name_tokens
    FROM delivered_lines
    WHERE file_name = 'products.csv' AND fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id, valid_from ORDER BY delivered_at DESC, file_id DESC, line_no DESC
    ) = 1
    UNION ALL
    SELECT item_id, NULL, if(isnan(price_log2), NULL, price_log2), name_tokens FROM products
), changes AS (
    SELECT *
    FROM stated
    WINDOW in_time AS (PARTITION BY item_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1
         OR price_log2 IS DISTINCT FROM lag(price_log2) OVER in_time
         OR name_tokens IS DISTINCT FROM lag(name_tokens) OVER in_time
)
SELECT item_id, valid_from,
       lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from NULLS FIRST) AS valid_until,
       price_log2, name_tokens
FROM changes
