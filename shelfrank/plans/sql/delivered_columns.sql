-- The columns of each kind of delivered file, and where a file's header has them.
WITH layouts (file_name, separator, headers, required) AS (
    VALUES
        ('train-queries.csv', ';',
         'queryId sessionId duration eventdate searchstring.tokens items is.test', 'queryId'),
        ('train-clicks.csv', ';', 'queryId timeframe itemId', 'queryId timeframe itemId'),
        ('train-item-views.csv', ';', 'sessionId userId itemId timeframe eventdate',
            'itemId timeframe'),
        ('train-purchases.csv', ';',
         'sessionId userId timeframe eventdate ordernumber itemId', 'timeframe itemId'),
        ('products.csv', ';', 'itemId pricelog2 product.name.tokens', 'itemId'),
        ('product-categories.csv', ';', 'itemId categoryId', 'itemId categoryId'),
        ('ndcg_test.csv', ',', 'queryId qndcg', 'queryId')
)
SELECT file_id, separator, header,
       list_contains(string_split(required, ' '), header) AS required,
       list_position(names, header) AS place, len(names) AS width
FROM (
    SELECT *, unnest(string_split(headers, ' ')) AS header,
           string_split(regexp_split_to_array(content, '\r?\n')[1], separator) AS names
    FROM delivered_files
    JOIN layouts USING (file_name)
)
