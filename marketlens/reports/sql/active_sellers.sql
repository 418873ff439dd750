SELECT grain, period_start, count(DISTINCT seller_id) AS active_sellers
FROM order_periods LEFT JOIN sold_items USING (order_id)
GROUP BY grain, period_start
HAVING count(seller_id) > 0 OR grain = 'all'
