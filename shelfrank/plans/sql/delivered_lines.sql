-- Every data line of a delivered file with its typed values and its first fault, if any.
-- uses: delivered_columns
WITH lines AS (
    SELECT file_id, file_name, delivered_at, unnest(texts) AS line,
           unnest(range(len(texts))) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS texts FROM delivered_files)
), cells AS (
    SELECT *, nullif(nullif(string_split(line, separator)[place], ''), 'NA') AS cell,
           CASE WHEN header IN ('searchstring.tokens', 'items', 'product.name.tokens') THEN true
                WHEN header IN ('pricelog2', 'qndcg')
                    THEN regexp_full_match(cell, '-?[0-9]{1,18}(\.[0-9]+)?')
                WHEN header = 'is.test' THEN cell IN ('TRUE', 'FALSE')
                WHEN header = 'eventdate'
                    THEN len(cell) = 10
                         AND try_cast(cell AS DATE)::VARCHAR IS NOT DISTINCT FROM cell
                ELSE regexp_full_match(cell, '[0-9]{1,18}') END AS well_formed
    FROM lines
    JOIN delivered_columns USING (file_id)
    WHERE line_no > 0 AND line <> ''
)
SELECT file_id, file_name, delivered_at, line_no::INT AS line_no,
       CASE WHEN bool_or(len(string_split(line, separator)) <> width) THEN 'wrong_width'
            WHEN bool_or(cell IS NOT NULL AND NOT well_formed) THEN 'bad_value'
            WHEN bool_or(cell IS NULL AND required) THEN 'missing_value' END AS fault,
       try_cast(max(cell) FILTER (header = 'queryId') AS BIGINT) AS query_id,
       try_cast(max(cell) FILTER (header = 'sessionId') AS BIGINT) AS session_id,
       try_cast(max(cell) FILTER (header = 'userId') AS BIGINT) AS user_id,
       try_cast(max(cell) FILTER (header = 'itemId') AS BIGINT) AS item_id,
       try_cast(max(cell) FILTER (header = 'categoryId') AS BIGINT) AS category_id,
       try_cast(max(cell) FILTER (header = 'ordernumber') AS BIGINT) AS order_number,
       try_cast(max(cell) FILTER (header = 'duration') AS BIGINT) AS duration,
       try_cast(max(cell) FILTER (header = 'timeframe') AS BIGINT) AS timeframe,
       try_cast(max(cell) FILTER (header = 'eventdate') AS DATE) AS event_date,
       try_cast(max(cell) FILTER (header = 'is.test') AS BOOLEAN) AS is_test,
       try_cast(max(cell) FILTER (header = 'pricelog2') AS DOUBLE) AS price_log2,
       try_cast(max(cell) FILTER (header = 'qndcg') AS DOUBLE) AS qndcg,
       max(cell) FILTER (header = 'searchstring.tokens') AS search_tokens,
       max(cell) FILTER (header = 'items') AS result_items,
       max(cell) FILTER (header = 'product.name.tokens') AS name_tokens
FROM cells
GROUP BY file_id, file_name, delivered_at, line_no
