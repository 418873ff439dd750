SELECT coalesce(sum(price), 0) / nullif(count(DISTINCT order_id), 0) AS aov
FROM sold_items WHERE quarter_start = '2017-10-01'
