SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, customer_id AS missing_key
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id
              FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id
              FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_order_items', 'seller_id', seller_id
              FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'raw_order_payments', 'order_id', order_id
              FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_reviews', 'order_id', order_id
              FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
