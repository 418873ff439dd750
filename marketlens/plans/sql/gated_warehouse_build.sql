WITH needs(mart, inputs) AS (VALUES
    ('dim_sellers', ['stg_sellers']),
    ('dim_products', ['stg_products']),
    ('dim_customers', ['stg_orders', 'stg_customers']),
    ('fct_orders', ['stg_orders', 'stg_customers']),
    ('fct_order_payments', ['stg_orders', 'stg_customers', 'stg_order_payments']),
    ('fct_order_reviews', ['stg_orders', 'stg_order_reviews']),
    ('fct_order_items', ['stg_orders', 'stg_customers', 'stg_order_items', 'stg_products',
        'stg_sellers'])
), skipped AS (
    SELECT mart FROM needs JOIN staging_test_report ON list_contains(inputs, model) AND NOT passed
), tests AS (
    SELECT * FROM staging_test_report
    UNION ALL
    -- Only the review fact can be built while the mart that it refers to is held back.
    SELECT * FROM mart_test_report
    WHERE NOT (test = 'relationships' AND 'fct_orders' IN (SELECT mart FROM skipped))
)
SELECT model, if(model IN (SELECT mart FROM skipped), NULL, failing) AS failed_tests,
       CASE WHEN model IN (SELECT mart FROM skipped) THEN 'skipped'
            WHEN failing > 0 THEN 'failed' ELSE 'passed' END AS status
FROM (SELECT model, count(*) FILTER (NOT passed) AS failing FROM tests GROUP BY model)
