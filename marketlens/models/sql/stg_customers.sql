SELECT * REPLACE (lpad(customer_zip_code_prefix::VARCHAR, 5, '0') AS customer_zip_code_prefix)
FROM raw_customers
