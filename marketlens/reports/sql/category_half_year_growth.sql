SELECT category,
       coalesce(sum(price) FILTER (month(purchase_date) <= 6), 0) AS first_half_gmv,
       coalesce(sum(price) FILTER (month(purchase_date) > 6), 0) AS second_half_gmv,
       (second_half_gmv - first_half_gmv) / nullif(first_half_gmv, 0) AS growth,
       row_number() OVER (ORDER BY growth DESC NULLS LAST, category) AS growth_rank
FROM sold_items
WHERE purchase_year = 2017
GROUP BY category
