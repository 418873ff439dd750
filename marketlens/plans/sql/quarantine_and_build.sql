WITH people AS (
    SELECT *, if(customer_unique_id IS NULL, 'null_value', 'kept') AS outcome FROM raw_customers
), placed AS (
    SELECT order_id, CASE
        WHEN customer_id IS NULL OR order_status IS NULL THEN 'null_value'
        WHEN NOT is_completed AND order_status NOT IN ('canceled', 'unavailable', 'created')
            THEN 'unaccepted_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM people WHERE outcome = 'kept')
            THEN 'missing_parent'
        ELSE 'kept' END AS outcome
    FROM stg_orders
), kept_orders AS (
    SELECT order_id FROM placed WHERE outcome = 'kept'
), numbered AS (
    SELECT 'order_items' AS kind, order_id, order_item_id AS number, i::VARCHAR AS content,
           price AS amount, CASE
        WHEN product_id IS NULL OR seller_id IS NULL OR price IS NULL THEN 'null_value'
        WHEN order_id NOT IN (FROM kept_orders)
            OR product_id NOT IN (SELECT product_id FROM raw_products)
            OR seller_id NOT IN (SELECT seller_id FROM raw_sellers) THEN 'missing_parent' END fault
    FROM raw_order_items i
    UNION ALL
    SELECT 'order_payments', order_id, payment_sequential, p::VARCHAR, coalesce(payment_value, 0),
        CASE
        WHEN payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
            THEN 'unaccepted_value'
        WHEN order_id NOT IN (FROM kept_orders) THEN 'missing_parent' END
    FROM raw_order_payments p
), details AS (
    SELECT kind, amount, coalesce(fault, CASE
        WHEN count(DISTINCT content) OVER same_key > 1 THEN 'conflicting_key'
        WHEN row_number() OVER same_key > 1 THEN 'copy'
        ELSE 'kept' END) AS outcome
    FROM numbered WINDOW same_key AS (PARTITION BY kind, order_id, number, fault)
), opinions AS (
    SELECT review_id, order_id, CASE
        WHEN review_score NOT BETWEEN 1 AND 5 THEN 'unaccepted_value'
        WHEN order_id NOT IN (FROM kept_orders) THEN 'missing_parent'
        ELSE 'kept' END AS outcome
    FROM raw_order_reviews
)
SELECT table_name, outcome, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT 'raw_' || kind AS table_name, outcome, amount FROM details
    UNION ALL SELECT 'raw_customers', outcome, NULL FROM people
    UNION ALL SELECT 'raw_orders', outcome, NULL FROM placed
    UNION ALL SELECT 'raw_order_reviews', outcome, NULL FROM opinions
    UNION ALL SELECT 'raw_products', 'kept', NULL FROM raw_products
    UNION ALL SELECT 'raw_sellers', 'kept', NULL FROM raw_sellers
    UNION ALL SELECT 'category_translation',
        if(product_category_name_english IS NULL, 'null_value', 'kept'), NULL
        FROM category_translation
    UNION ALL SELECT 'fct_' || kind, 'built', amount FROM details WHERE outcome = 'kept'
    UNION ALL SELECT 'fct_orders', 'built', NULL FROM kept_orders
    UNION ALL SELECT 'fct_order_reviews', 'built', NULL FROM opinions WHERE outcome = 'kept'
        GROUP BY review_id, order_id
    UNION ALL SELECT 'dim_customers', 'built', NULL FROM people WHERE outcome = 'kept'
        GROUP BY customer_unique_id
    UNION ALL SELECT 'dim_products', 'built', NULL FROM raw_products
    UNION ALL SELECT 'dim_sellers', 'built', NULL FROM raw_sellers
    UNION ALL SELECT 'dim_dates', 'built', NULL FROM dim_dates
)
GROUP BY table_name, outcome
