SELECT coalesce(sum(price) FILTER (region = 'Southeast'), 0) AS gmv,
       gmv / nullif(sum(price), 0) AS share
FROM sold_items
