-- uses: delivered_lines
SELECT file_id, line_no, item_id, delivered_at,
       lag(price_log2) OVER (
           PARTITION BY item_id ORDER BY delivered_at NULLS FIRST, file_id, line_no
       ) AS old_price_log2,
       price_log2 AS new_price_log2
FROM (
    SELECT * FROM delivered_lines WHERE file_name = 'products.csv' AND fault IS NULL
    UNION ALL BY NAME
    SELECT * FROM products
)
WHERE NOT isnan(price_log2)
QUALIFY old_price_log2 <> new_price_log2
