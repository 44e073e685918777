-- uses: attributed_impressions
SELECT query_id, position, item_id, relevance FROM attributed_impressions
