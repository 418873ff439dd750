SELECT coalesce(sum(freight_value), 0) AS freight FROM sold_items WHERE purchase_year = 2017
