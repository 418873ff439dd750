SELECT order_id, coalesce(charged, 0) AS item_total, coalesce(paid, 0) AS paid_total,
       paid_total - item_total AS difference,
       CASE WHEN i.order_id IS NULL THEN 'no_items' WHEN p.order_id IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS reason
FROM (SELECT order_id, sum(price + freight_value) AS charged FROM raw_order_items GROUP BY 1) i
FULL JOIN (SELECT order_id, sum(payment_value) AS paid
    FROM raw_order_payments GROUP BY 1) p USING (order_id)
WHERE difference <> 0
