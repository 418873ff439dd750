SELECT count(DISTINCT order_id)
           FILTER (payment_type = 'boleto') / nullif(count(DISTINCT order_id), 0) AS share
FROM completed_payments WHERE purchase_year = 2017
