SELECT period_start AS month_start, gmv, orders
FROM department_revenue
WHERE grain = 'month' AND year(period_start) = 2017 AND department = 'Health & Beauty'
