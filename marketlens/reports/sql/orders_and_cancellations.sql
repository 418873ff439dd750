SELECT grain, period_start, count(order_id) AS placed_orders,
       count(*) FILTER (is_completed) AS completed_orders,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       canceled_orders / nullif(completed_orders + canceled_orders, 0) AS cancellation_rate
FROM order_periods LEFT JOIN stg_orders USING (order_id)
GROUP BY grain, period_start
