SELECT coalesce(sum(price), 0) AS gmv FROM sold_items WHERE quarter_start = '2018-01-01'
