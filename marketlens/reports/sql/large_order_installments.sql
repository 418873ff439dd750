SELECT count(DISTINCT order_id) AS orders, count(*) AS payments,
       avg(payment_installments) AS mean_installments
FROM raw_order_payments
WHERE payment_type = 'credit_card' AND payment_installments IS NOT NULL
  AND order_id IN (SELECT order_id FROM sold_items GROUP BY order_id HAVING sum(price) > 500)
