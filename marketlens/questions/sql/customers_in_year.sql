SELECT count(DISTINCT customer_unique_id) AS customers
FROM dated_orders WHERE is_completed AND purchase_year = 2018
