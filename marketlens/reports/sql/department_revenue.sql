SELECT grain, period_start, department, coalesce(sum(price), 0) AS gmv,
       coalesce(sum(price + freight_value), 0) AS tov, count(DISTINCT order_id) AS orders
FROM sold_items JOIN order_periods USING (order_id)
WHERE grain IN ('month', 'quarter')
GROUP BY ALL
