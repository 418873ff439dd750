-- Each order under every period that holds it, and one empty row that keeps 'all' in any result.
SELECT order_id, grain, date_trunc(grain, purchase_date)::DATE AS period_start
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM dated_orders)
WHERE purchase_date IS NOT NULL
UNION ALL SELECT order_id, 'all', NULL FROM raw_orders
UNION ALL SELECT NULL, 'all', NULL
