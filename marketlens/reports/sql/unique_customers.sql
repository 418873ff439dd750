SELECT grain, period_start, count(customer_unique_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers
FROM order_periods LEFT JOIN (SELECT * FROM fct_orders WHERE is_completed) USING (order_id)
GROUP BY grain, period_start
HAVING customers > 0 OR grain = 'all'
