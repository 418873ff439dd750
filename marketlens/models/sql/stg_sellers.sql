SELECT * REPLACE (lpad(seller_zip_code_prefix::VARCHAR, 5, '0') AS seller_zip_code_prefix)
FROM raw_sellers
