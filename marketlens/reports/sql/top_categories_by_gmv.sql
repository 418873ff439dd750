SELECT purchase_year, category, coalesce(sum(price), 0) AS gmv,
       row_number() OVER (PARTITION BY purchase_year ORDER BY gmv DESC, category) AS gmv_rank
FROM sold_items
WHERE purchase_year IS NOT NULL
GROUP BY purchase_year, category
QUALIFY gmv_rank <= 10
