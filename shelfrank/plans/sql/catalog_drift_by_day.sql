-- uses: products_as_shown, catalog_versions
WITH compared AS (
    SELECT s.*, l.item_id AS latest_item, l.price_log2 AS latest_price, l.name_tokens AS latest_name,
           1 - s.price_log2 / nullif(max(s.price_log2) OVER one_list, 0) AS as_shown,
           1 - l.price_log2 / nullif(max(l.price_log2) OVER one_list, 0) AS as_latest
    FROM products_as_shown s
    LEFT JOIN (FROM catalog_versions WHERE valid_until IS NULL) l ON l.item_id = s.item_id
    WINDOW one_list AS (PARTITION BY query_id)
)
SELECT coalesce(event_date::VARCHAR, 'undated') AS event_day,
       count(*) AS shown_items,
       count(*) FILTER (NOT listed AND latest_item IS NOT NULL) AS listed_later,
       count(*) FILTER (listed AND price_log2 IS DISTINCT FROM latest_price) AS repriced,
       count(*) FILTER (listed AND name_tokens IS DISTINCT FROM latest_name) AS renamed,
       count(*) FILTER (as_shown IS DISTINCT FROM as_latest) AS shifted,
       avg(abs(as_shown - as_latest)) AS mean_shift
FROM compared
GROUP BY ALL
