SELECT table_name, key_1, key_2, count(*) AS row_count, count(DISTINCT content) AS versions
FROM (
    SELECT 'raw_order_items' AS table_name, order_id AS key_1, order_item_id::VARCHAR AS key_2,
           to_json(t)::VARCHAR AS content
    FROM raw_order_items t
    UNION ALL SELECT 'raw_order_payments', order_id, payment_sequential::VARCHAR,
    to_json(t)::VARCHAR
              FROM raw_order_payments t
    UNION ALL SELECT 'raw_order_reviews', review_id, order_id, to_json(t)::VARCHAR
        FROM raw_order_reviews t
)
GROUP BY ALL
HAVING count(*) > 1
