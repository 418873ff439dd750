SELECT md5(order_id || '-' || order_item_id) AS order_item_pk,
       * RENAME (shipping_limit_date AS shipping_limit_at)
FROM raw_order_items
