SELECT coalesce(sum(price + freight_value), 0) AS tov
FROM sold_items WHERE department = 'Electronics' AND quarter_start = '2017-04-01'
