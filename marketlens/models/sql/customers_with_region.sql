SELECT c.*, coalesce(region, 'Unknown') AS customer_region
FROM stg_customers c LEFT JOIN state_regions ON state = customer_state
