-- Dated orders of known people, with the months of the person's first order and first purchase.
SELECT customer_unique_id AS person, month_start, is_completed,
       min(month_start) OVER history AS cohort_month,
       min(month_start) FILTER (is_completed) OVER history AS first_completed_month
FROM dated_orders
WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_unique_id)
