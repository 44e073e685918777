-- uses: keyword_impressions
SELECT *
FROM (
    SELECT query_id, item_id, category_id,
           count(*) OVER (PARTITION BY query_id, category_id)
               / count(*) OVER (PARTITION BY query_id) AS category_share
    FROM keyword_impressions
    JOIN product_categories USING (item_id)
)
QUALIFY row_number() OVER (
    PARTITION BY query_id, item_id ORDER BY category_share DESC, category_id
) = 1
