SELECT DISTINCT ON (customer_unique_id)
       c.* EXCLUDE (customer_id),
       min(purchased_at) OVER person AS first_purchased_at,
       max(purchased_at) OVER person AS last_purchased_at,
       count(DISTINCT customer_id) FILTER (is_completed) OVER person AS completed_order_count,
       completed_order_count >= 2 AS is_repeat_buyer
FROM customers_with_region c LEFT JOIN stg_orders USING (customer_id)
WINDOW person AS (PARTITION BY customer_unique_id)
ORDER BY purchased_at DESC NULLS LAST, customer_id
