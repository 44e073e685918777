-- The distinct items of stored and delivered keyword searches, each with its version of that day.
-- uses: delivered_lines, catalog_versions
WITH corrected AS (
    SELECT query_id, event_date, search_tokens, result_items
    FROM delivered_lines
    WHERE file_name = 'train-queries.csv' AND fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY query_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC
    ) = 1
), entries AS (
    SELECT query_id, event_date, search_tokens, unnest(string_split(result_items, ',')) AS entry
    FROM (FROM corrected UNION ALL BY NAME FROM search_queries ANTI JOIN corrected USING (query_id))
    WHERE search_tokens IS NOT NULL
), pairs AS (
    SELECT DISTINCT query_id, event_date, search_tokens, try_cast(entry AS BIGINT) AS item_id
    FROM entries
    WHERE regexp_full_match(entry, '[0-9]{1,18}')
)
SELECT p.*, v.item_id IS NOT NULL AS listed, v.valid_from, v.price_log2, v.name_tokens
FROM pairs p
LEFT JOIN catalog_versions v
       ON v.item_id = p.item_id
      AND coalesce(p.event_date, '-infinity') >= coalesce(v.valid_from, '-infinity')
      AND coalesce(p.event_date, '-infinity') < coalesce(v.valid_until, 'infinity')
