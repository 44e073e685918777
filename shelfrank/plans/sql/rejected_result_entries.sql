WITH entries AS (
    SELECT query_id, unnest(range(len(texts)))::INT AS entry_no, unnest(texts) AS entry
    FROM (SELECT *, string_split(result_items, ',') AS texts FROM search_queries)
    WHERE search_tokens IS NOT NULL AND result_items <> ''
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(entry, '[0-9]{1,18}') THEN NULL
                WHEN entry = '' THEN 'empty'
                WHEN entry = 'NA' THEN 'missing'
                WHEN regexp_full_match(entry, '[0-9]+') THEN 'too_long'
                WHEN regexp_full_match(entry, '[ \t\r\n]*[0-9]{1,18}[ \t\r\n]*') THEN 'padded'
                ELSE 'malformed' END AS fault
    FROM entries
)
SELECT e.*, count(below.entry_no) AS moved_items
FROM judged e
LEFT JOIN judged below
       ON below.query_id = e.query_id AND below.entry_no > e.entry_no AND below.fault IS NULL
WHERE e.fault IS NOT NULL
GROUP BY ALL
