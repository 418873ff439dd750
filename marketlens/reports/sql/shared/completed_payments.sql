SELECT p.*, purchase_year
FROM raw_order_payments p JOIN dated_orders USING (order_id)
WHERE is_completed
