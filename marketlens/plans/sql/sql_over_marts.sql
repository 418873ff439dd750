SELECT sum(price) AS gmv FROM sold_items
