-- uses: item_viewed_rank
SELECT * FROM item_viewed_rank
