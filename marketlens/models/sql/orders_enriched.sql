SELECT o.*, customer_unique_id, customer_state, customer_region,
       timezone('America/Sao_Paulo', timezone('UTC', purchased_at)) AS purchased_at_sao_paulo,
       order_status = 'delivered' AS is_delivered,
       order_status = 'canceled' AS is_canceled,
       if(is_delivered, delivered_to_customer_at::DATE - purchased_at::DATE, NULL)
           AS delivery_time_days,
       delivered_to_carrier_at::DATE - approved_at::DATE AS carrier_handoff_days,
       if(is_delivered, delivered_to_customer_at > estimated_delivery_at, NULL) AS is_late,
       NOT is_late AS is_on_time,
       if(is_late, delivered_to_customer_at::DATE - estimated_delivery_at::DATE, NULL) AS days_late
FROM stg_orders o LEFT JOIN customers_with_region USING (customer_id)
