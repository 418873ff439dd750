SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since, cohort_size,
       count(DISTINCT person) AS active_customers, active_customers / cohort_size AS retention
FROM person_orders
JOIN (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM person_orders GROUP BY 1)
  USING (cohort_month)
WHERE is_completed
GROUP BY 1, 2, 3
