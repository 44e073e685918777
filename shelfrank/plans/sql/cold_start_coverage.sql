-- uses: attributed_impressions
WITH training AS (SELECT * FROM attributed_impressions WHERE NOT is_test)
SELECT string_seen, item_seen, pair_seen, pair_clicked, count(*) AS impressions,
       count(*) / sum(count(*)) OVER () AS impression_share
FROM (
    SELECT EXISTS (FROM training WHERE search_tokens = t.search_tokens) AS string_seen,
           EXISTS (FROM training WHERE item_id = t.item_id) AS item_seen,
           EXISTS (FROM training WHERE search_tokens = t.search_tokens AND item_id = t.item_id)
               AS pair_seen,
           EXISTS (FROM training WHERE search_tokens = t.search_tokens AND item_id = t.item_id
               AND clicked)
               AS pair_clicked
    FROM attributed_impressions t
    WHERE is_test
)
GROUP BY string_seen, item_seen, pair_seen, pair_clicked
