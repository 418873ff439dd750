SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_customers' AS table_name, 'customer_unique_id' AS column_name,
           customer_id AS row_key
    FROM raw_customers WHERE customer_unique_id IS NULL
    UNION ALL SELECT 'raw_orders', 'customer_id', order_id FROM raw_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'raw_orders', 'order_status', order_id FROM raw_orders
        WHERE order_status IS NULL
    UNION ALL SELECT 'raw_order_items', 'product_id', order_id || '-' || order_item_id
              FROM raw_order_items WHERE product_id IS NULL
    UNION ALL SELECT 'raw_order_items', 'seller_id', order_id || '-' || order_item_id
              FROM raw_order_items WHERE seller_id IS NULL
    UNION ALL SELECT 'raw_order_items', 'price', order_id || '-' || order_item_id
              FROM raw_order_items WHERE price IS NULL
    UNION ALL SELECT 'category_translation', 'product_category_name_english', product_category_name
              FROM category_translation WHERE product_category_name_english IS NULL
)
GROUP BY ALL
