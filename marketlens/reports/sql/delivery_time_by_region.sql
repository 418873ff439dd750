SELECT region, count(*) AS orders, avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.95) AS p95_days, max(days) AS max_days
FROM (SELECT unnest([region, 'all']) AS region, delivery_time_days AS days FROM dated_orders)
WHERE days IS NOT NULL
GROUP BY region
