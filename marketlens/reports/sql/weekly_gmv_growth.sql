SELECT range::DATE AS week_start, coalesce(sum(price), 0) AS gmv,
       lag(gmv) OVER (ORDER BY range) AS previous_gmv,
       (gmv - previous_gmv) / nullif(previous_gmv, 0) AS growth
FROM range(DATE '2017-01-02', DATE '2018-08-21', INTERVAL 7 DAYS)
LEFT JOIN sold_items ON date_trunc('week', purchase_date) = range
GROUP BY range
