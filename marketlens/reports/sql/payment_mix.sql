WITH paid AS (
    SELECT *, unnest([purchase_year::VARCHAR, 'all']) AS period FROM completed_payments
), totals AS (
    SELECT period, count(*) AS all_payments, count(DISTINCT order_id) AS all_orders
               FROM paid GROUP BY period
)
SELECT period, payment_type, count(*) AS payments, payments / all_payments AS payment_share,
       count(DISTINCT order_id) AS orders, orders / all_orders AS order_share,
       coalesce(sum(payment_value), 0) AS paid_amount
FROM paid JOIN totals USING (period)
GROUP BY period, payment_type, all_payments, all_orders
