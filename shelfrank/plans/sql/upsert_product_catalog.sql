-- uses: delivered_lines
WITH latest AS (
    SELECT * FROM delivered_lines
    WHERE file_name = 'products.csv' AND fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT l.item_id, l.price_log2, l.name_tokens,
       CASE WHEN p.item_id IS NULL THEN 'inserted'
            WHEN l.price_log2 IS DISTINCT FROM p.price_log2
              OR l.name_tokens IS DISTINCT FROM p.name_tokens THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM latest l
LEFT JOIN products p ON p.item_id = l.item_id
UNION ALL
SELECT item_id, price_log2, name_tokens, 'unchanged' FROM products ANTI JOIN latest USING (item_id)
