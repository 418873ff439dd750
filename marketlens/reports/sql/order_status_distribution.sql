SELECT order_status, is_completed, count(*) AS orders,
       count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM stg_orders
GROUP BY order_status, is_completed
