WITH completed AS (
    SELECT order_id, order_id IN (SELECT order_id FROM raw_order_reviews) AS is_reviewed
    FROM stg_orders WHERE is_completed
)
SELECT grain, period_start, count(is_reviewed) AS orders,
       count(*) FILTER (is_reviewed) AS reviewed_orders, avg(is_reviewed::INT) AS coverage
FROM order_periods LEFT JOIN completed USING (order_id)
GROUP BY grain, period_start
HAVING count(is_reviewed) > 0 OR grain = 'all'
