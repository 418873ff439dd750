SELECT grain, period_start, count(is_on_time) AS evaluated_orders,
       count(*) FILTER (is_on_time) AS on_time_orders, avg(is_on_time::INT) AS on_time_rate
FROM order_periods LEFT JOIN fct_orders USING (order_id)
GROUP BY grain, period_start
HAVING evaluated_orders > 0 OR grain = 'all'
