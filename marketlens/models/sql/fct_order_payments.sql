SELECT p.*, purchased_at, is_completed
FROM stg_order_payments p LEFT JOIN stg_orders USING (order_id)
