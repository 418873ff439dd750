SELECT cohort_month AS month_start, count(DISTINCT person) AS customers
FROM person_orders WHERE year(cohort_month) = 2017 GROUP BY cohort_month
