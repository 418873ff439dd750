SELECT order_id, order_status, fault
FROM (
    UNPIVOT (
        SELECT order_id, order_status,
               purchased_at > approved_at AS approved_before_purchase,
               approved_at > delivered_to_carrier_at AS handed_off_before_approval,
               purchased_at > delivered_to_customer_at AS delivered_before_purchase,
               delivered_to_carrier_at > delivered_to_customer_at AS delivered_before_handoff,
               order_status = 'delivered' AND delivered_to_customer_at IS NULL
                   AS delivered_without_time,
               order_status = 'canceled' AND delivered_to_customer_at IS NOT NULL
                   AS canceled_with_delivery,
               purchased_at IS NULL AS no_purchase_time
        FROM stg_orders
    ) ON COLUMNS(* EXCLUDE (order_id, order_status)) INTO NAME fault VALUE applies
)
WHERE applies
