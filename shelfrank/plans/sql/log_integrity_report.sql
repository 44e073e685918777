-- uses: search_lists
WITH listed AS (SELECT DISTINCT unnest(ids) AS item_id FROM search_lists)
SELECT 'no_session' AS check_name,
       count(*) AS violations FROM search_queries WHERE session_id IS NULL
UNION ALL SELECT 'no_split', count(*) FROM search_queries WHERE is_test IS NULL
UNION ALL SELECT 'no_results', count(*) FROM search_lists WHERE len(ids) = 0
UNION ALL SELECT 'bad_entry', count(*) FROM search_queries
          WHERE result_items <> ''
              AND NOT regexp_full_match(result_items, '[0-9]{1,18}(,[0-9]{1,18})*')
UNION ALL SELECT 'no_product', count(*) FROM listed ANTI JOIN products USING (item_id)
UNION ALL SELECT 'no_category', count(*) FROM listed ANTI JOIN product_categories USING (item_id)
UNION ALL SELECT 'click_unknown_search', count(*)
          FROM search_clicks ANTI JOIN search_queries USING (query_id)
UNION ALL SELECT 'quality_unknown_search', count(*)
          FROM query_quality ANTI JOIN search_queries USING (query_id)
UNION ALL SELECT 'click_not_shown', count(*)
          FROM search_clicks JOIN search_lists USING (query_id)
          WHERE NOT list_contains(ids, item_id)
UNION ALL SELECT 'repeated_clicks', count(*) - count(DISTINCT c) FROM search_clicks c
UNION ALL SELECT 'repeated_views', count(*) - count(DISTINCT v) FROM item_views v
UNION ALL SELECT 'repeated_purchases', count(*) - count(DISTINCT p) FROM purchases p
