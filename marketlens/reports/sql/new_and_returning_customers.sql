SELECT month_start,
       count(DISTINCT person) FILTER (month_start = cohort_month) AS new_customers,
       count(DISTINCT person) FILTER (is_completed) AS buyers,
       count(DISTINCT person) FILTER (is_completed AND month_start > first_completed_month)
           AS returning_customers
FROM person_orders
GROUP BY month_start
