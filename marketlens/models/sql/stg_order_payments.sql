SELECT md5(order_id || '-' || payment_sequential) AS order_payment_pk, *
FROM raw_order_payments
