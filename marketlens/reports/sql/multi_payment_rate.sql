SELECT count(*) AS paid_orders,
       count(*) FILTER (records > 1) AS multi_payment_orders,
       avg((records > 1)::INT) AS multi_payment_rate,
       count(*) FILTER (kinds > 1) AS multi_type_orders, avg((kinds > 1)::INT) AS multi_type_rate
FROM (SELECT count(*) AS records, count(DISTINCT payment_type) AS kinds
      FROM completed_payments GROUP BY order_id)
