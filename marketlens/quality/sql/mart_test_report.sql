WITH cells AS (
    SELECT 'dim_products' AS model, to_json(t) AS content FROM dim_products t
    UNION ALL SELECT 'dim_customers', to_json(t) FROM dim_customers t
    UNION ALL SELECT 'dim_sellers', to_json(t) FROM dim_sellers t
    UNION ALL SELECT 'dim_dates', to_json(t) FROM dim_dates t
    UNION ALL SELECT 'fct_orders', to_json(t) FROM fct_orders t
    UNION ALL SELECT 'fct_order_items', to_json(t) FROM fct_order_items t
    UNION ALL SELECT 'fct_order_payments', to_json(t) FROM fct_order_payments t
    UNION ALL SELECT 'fct_order_reviews', to_json(t) FROM fct_order_reviews t
), declared(model, key, required) AS (VALUES
    ('dim_products', 'product_id', ['product_category_name', 'product_department']),
    ('dim_customers', 'customer_unique_id', []),
    ('dim_sellers', 'seller_id', []),
    ('dim_dates', 'date_day', []),
    ('fct_orders', 'order_id', ['is_completed']),
    ('fct_order_items', 'order_item_pk',
        ['order_id', 'product_id', 'seller_id', 'is_completed', 'gmv_amount']),
    ('fct_order_payments', 'order_payment_pk', ['order_id']),
    ('fct_order_reviews', 'review_pk', ['order_id'])
), refers(model, column_name) AS (VALUES
    ('fct_order_items', 'product_id'), ('fct_order_items', 'seller_id'),
    ('fct_order_items', 'customer_unique_id'), ('fct_orders', 'customer_unique_id'),
    ('fct_order_payments', 'order_id'), ('fct_order_reviews', 'order_id')
), listed(model, column_name, accepted) AS (VALUES
    ('dim_products', 'product_department',
     list_append((SELECT list(product_department) FROM category_departments), 'Other')),
    ('dim_customers', 'customer_region',
        list_append((SELECT list(region) FROM state_regions), 'Unknown')),
    ('dim_sellers', 'seller_region',
        list_append((SELECT list(region) FROM state_regions), 'Unknown')),
    ('fct_orders', 'order_status',
     ['delivered', 'shipped', 'processing', 'invoiced', 'approved', 'canceled', 'unavailable',
         'created']),
    ('fct_order_payments', 'payment_type',
        ['credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined']),
    ('fct_order_reviews', 'review_score', ['1', '2', '3', '4', '5'])
), key_values AS (
    SELECT model, key, content ->> key AS value, count(*) AS copies
    FROM declared LEFT JOIN cells USING (model) GROUP BY ALL
), outcomes AS (
    SELECT model, column_name, 'not_null' AS test,
           count(content) - count(content ->> column_name) AS failures
    FROM (SELECT model, unnest(list_append(required, key)) AS column_name FROM declared)
    LEFT JOIN cells USING (model)
    GROUP BY ALL
    UNION ALL
    SELECT model, key, 'unique', count(value) FILTER (copies > 1) FROM key_values GROUP BY ALL
    UNION ALL
    SELECT child.model, column_name, 'relationships', count(child.value) - count(parent.value)
    FROM (SELECT model, column_name, content ->> column_name AS value
          FROM refers LEFT JOIN cells USING (model)) child
    LEFT JOIN key_values parent ON key = column_name AND parent.value = child.value
    GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'accepted_values',
           count(DISTINCT value) FILTER (NOT list_contains(accepted, value))
    FROM (SELECT *, content ->> column_name AS value FROM listed LEFT JOIN cells USING (model))
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM outcomes
