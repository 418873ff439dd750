SELECT grouping(year_month, customer_state, department) AS totalled, year_month, customer_state,
       department, coalesce(sum(price), 0) AS gmv, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers
FROM (SELECT *, strftime(purchase_date, '%Y-%m') AS year_month FROM sold_items)
WHERE purchase_date IS NOT NULL
GROUP BY CUBE (year_month, customer_state, department)
HAVING count(*) > 0
