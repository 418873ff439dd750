SELECT seller_state, count(*) AS delivered_orders, count(carrier_handoff_days) AS measured_orders,
       avg(carrier_handoff_days) AS mean_handoff_days,
       row_number() OVER (ORDER BY delivered_orders DESC, seller_state) AS volume_rank
FROM (SELECT DISTINCT order_id, seller_state, carrier_handoff_days FROM ordered_items
    WHERE is_delivered)
WHERE seller_state IS NOT NULL
GROUP BY seller_state
QUALIFY volume_rank <= 10
