-- Every search with the ids of its result list.
SELECT *,
       coalesce(
           list_filter(string_split(result_items, ','),
               lambda x: regexp_full_match(x, '[0-9]{1,18}')),
           []
       )::BIGINT[] AS ids
FROM search_queries
