SELECT s.*, coalesce(region, 'Unknown') AS seller_region
FROM stg_sellers s LEFT JOIN state_regions ON state = seller_state
