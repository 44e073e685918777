-- uses: attributed_impressions
SELECT query_id, item_id, judgment, concat_ws(' ', query_id, item_id, judgment) AS line
FROM attributed_impressions
