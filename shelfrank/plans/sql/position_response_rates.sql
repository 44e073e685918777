-- uses: attributed_impressions
SELECT position, count(*) AS impressions, avg(clicked::INT) AS click_rate,
       avg(viewed::INT) AS view_rate, avg(purchased::INT) AS purchase_rate
FROM attributed_impressions
WHERE NOT is_test
GROUP BY ALL
