SELECT dayofweek(purchase_date) AS day_of_week, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0) AS gmv, gmv / orders AS aov
FROM sold_items
WHERE purchase_date IS NOT NULL
GROUP BY 1
