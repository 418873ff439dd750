SELECT coalesce(strftime(month_start, '%Y-%m'), 'all') AS period, count(*) AS orders,
       count(*) FILTER (delivery_time_days > 60) AS outliers, avg(delivery_time_days) AS mean_days,
       avg(delivery_time_days) FILTER (delivery_time_days <= 60) AS mean_days_without_outliers
FROM dated_orders
WHERE delivery_time_days IS NOT NULL
GROUP BY ROLLUP (month_start)
HAVING count(*) > 0
