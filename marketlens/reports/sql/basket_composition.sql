SELECT count(*) AS orders,
       count(*) FILTER (items > 1) AS multi_item_orders, avg((items > 1)::INT) AS multi_item_rate,
       count(*) FILTER (sellers > 1) AS multi_seller_orders,
       avg((sellers > 1)::INT) AS multi_seller_rate
FROM (SELECT count(*) AS items, count(DISTINCT seller_id) AS sellers
    FROM sold_items GROUP BY order_id)
