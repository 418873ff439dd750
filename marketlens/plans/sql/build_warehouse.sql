SELECT 'fct_order_items' AS mart, count(*) AS row_count,
       count(*) FILTER (is_completed) AS completed_rows,
       coalesce(sum(gmv_amount) FILTER (is_completed), 0) AS completed_amount
FROM fct_order_items
UNION ALL SELECT 'fct_order_payments', count(*), count(*) FILTER (is_completed),
                 coalesce(sum(payment_value) FILTER (is_completed), 0) FROM fct_order_payments
UNION ALL SELECT 'fct_orders', count(*), count(*) FILTER (is_completed), NULL FROM fct_orders
UNION ALL SELECT 'fct_order_reviews', count(*), count(*) FILTER (is_completed), NULL
    FROM fct_order_reviews
UNION ALL SELECT 'dim_customers', count(*), NULL, NULL FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), NULL, NULL FROM raw_products
UNION ALL SELECT 'dim_sellers', count(*), NULL, NULL FROM raw_sellers
UNION ALL SELECT 'dim_dates', count(*), NULL, NULL FROM dim_dates
