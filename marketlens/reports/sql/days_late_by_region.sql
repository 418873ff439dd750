SELECT region, count(*) AS late_orders, avg(days_late) AS mean_days_late
FROM (SELECT unnest([region, 'all']) AS region, days_late FROM dated_orders WHERE is_late)
GROUP BY region
