SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, order_status AS bad_value
    FROM stg_orders WHERE NOT is_completed
        AND order_status NOT IN ('canceled', 'unavailable', 'created')
    UNION ALL SELECT 'raw_order_payments', 'payment_type', payment_type FROM raw_order_payments
              WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card',
                  'not_defined')
    UNION ALL SELECT 'raw_order_reviews', 'review_score', review_score::VARCHAR
        FROM raw_order_reviews
              WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'raw_customers', 'customer_state', customer_state FROM raw_customers
              WHERE customer_state NOT IN (SELECT state FROM state_regions)
    UNION ALL SELECT 'raw_sellers', 'seller_state', seller_state FROM raw_sellers
              WHERE seller_state NOT IN (SELECT state FROM state_regions)
)
GROUP BY ALL
