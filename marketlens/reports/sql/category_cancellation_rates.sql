SELECT category, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (is_canceled) AS canceled_orders,
       canceled_orders / orders AS cancellation_rate,
       row_number() OVER (ORDER BY orders DESC, category) AS volume_rank
FROM ordered_items
WHERE is_completed OR is_canceled
GROUP BY category
QUALIFY volume_rank <= 10
