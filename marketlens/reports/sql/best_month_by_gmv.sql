SELECT purchase_year, first(month_start ORDER BY total DESC, month_start) AS month_start,
       max(total) AS gmv, max(total) / nullif(sum(total), 0) AS share_of_year
FROM (SELECT purchase_year, month_start, coalesce(sum(price), 0) AS total
    FROM sold_items GROUP BY ALL)
WHERE purchase_year IS NOT NULL
GROUP BY purchase_year
