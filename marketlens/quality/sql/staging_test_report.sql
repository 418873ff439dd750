WITH cells AS (
    SELECT * FROM (
        SELECT 'stg_customers' AS model, to_json(t) AS content FROM stg_customers t
        UNION ALL SELECT 'stg_orders', to_json(t) FROM stg_orders t
        UNION ALL SELECT 'stg_order_items', to_json(t) FROM stg_order_items t
        UNION ALL SELECT 'stg_order_payments', to_json(t) FROM stg_order_payments t
        UNION ALL SELECT 'stg_order_reviews', to_json(t) FROM stg_order_reviews t
        UNION ALL SELECT 'stg_products', to_json(t) FROM stg_products t
        UNION ALL SELECT 'stg_sellers', to_json(t) FROM stg_sellers t
        UNION ALL SELECT 'stg_category_translation', to_json(t) FROM category_translation t
    )
), declared(model, key, required) AS (VALUES
    ('stg_customers', 'customer_id', ['customer_id', 'customer_unique_id']),
    ('stg_orders', 'order_id', ['order_id', 'customer_id']),
    ('stg_order_items', 'order_item_pk',
        ['order_item_pk', 'order_id', 'order_item_id', 'product_id', 'seller_id']),
    ('stg_order_payments', 'order_payment_pk', ['order_payment_pk', 'order_id']),
    ('stg_order_reviews', NULL, ['review_id', 'order_id']),
    ('stg_products', 'product_id', ['product_id']),
    ('stg_sellers', 'seller_id', ['seller_id']),
    ('stg_category_translation', 'product_category_name',
        ['product_category_name', 'product_category_name_english'])
), outcomes AS (
    SELECT model, column_name, 'not_null' AS test,
           count(content) - count(content ->> column_name) AS failures
    FROM (SELECT model, unnest(required) AS column_name FROM declared) LEFT JOIN cells USING (model)
    GROUP BY ALL
    UNION ALL
    SELECT model, key, 'unique', count(value) FILTER (copies > 1)
    FROM (SELECT model, key, content ->> key AS value, count(*) AS copies
          FROM declared LEFT JOIN cells USING (model) WHERE key IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
    UNION ALL
    SELECT replace(table_name, 'raw_', 'stg_'), column_name, 'relationships',
           coalesce(sum(row_count), 0)::BIGINT
    FROM (VALUES ('raw_orders', 'customer_id'), ('raw_order_items', 'order_id'),
                 ('raw_order_items', 'product_id'), ('raw_order_items', 'seller_id'),
                 ('raw_order_payments', 'order_id'),
                 ('raw_order_reviews', 'order_id')) t(table_name, column_name)
    LEFT JOIN orphan_keys USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT replace(table_name, 'raw_', 'stg_'), column_name, 'accepted_values', count(bad_value)
    FROM (VALUES ('raw_orders', 'order_status'), ('raw_order_payments', 'payment_type'),
                 ('raw_order_reviews', 'review_score')) t(table_name, column_name)
    LEFT JOIN unaccepted_values USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM outcomes
