SELECT grain, period_start, count(i.order_id) AS items, count(DISTINCT i.order_id) AS orders,
       coalesce(sum(price), 0) AS gmv, coalesce(sum(freight_value), 0) AS freight,
       coalesce(sum(price + freight_value), 0) AS tov,
       gmv / nullif(orders, 0) AS aov, gmv / nullif(items, 0) AS avg_item_value,
       freight / nullif(gmv, 0) AS freight_ratio
FROM order_periods LEFT JOIN sold_items i USING (order_id)
GROUP BY grain, period_start
HAVING items > 0 OR grain = 'all'
