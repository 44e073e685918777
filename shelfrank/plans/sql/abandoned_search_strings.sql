-- uses: search_lists, attributed_impressions
SELECT search_tokens, count(*) AS searches, count(*) FILTER (len(ids) = 0) AS empty_searches,
       count(*) FILTER (NOT any_click) AS unclicked_searches,
       (empty_searches + unclicked_searches) / searches AS failure_rate
FROM search_lists
LEFT JOIN (SELECT query_id, bool_or(clicked) AS any_click FROM attributed_impressions GROUP BY ALL)
     USING (query_id)
WHERE search_tokens IS NOT NULL AND NOT is_test
GROUP BY search_tokens
