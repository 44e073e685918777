-- uses: delivered_lines
SELECT item_id, category_id, min(delivered_at) AS added_at
FROM delivered_lines
ANTI JOIN product_categories USING (item_id, category_id)
WHERE file_name = 'product-categories.csv' AND fault IS NULL
GROUP BY ALL
UNION ALL
SELECT DISTINCT item_id, category_id, NULL FROM product_categories
