SELECT i.* RENAME (price AS gmv_amount, freight_value AS freight_amount),
       price + freight_value AS tov_amount,
       customer_id, customer_unique_id, order_status, is_completed, purchased_at,
       purchased_at_sao_paulo, customer_state, customer_region, seller_state, seller_region,
       customer_state = seller_state AS is_intra_state, product_category_name, product_department
FROM stg_order_items i
LEFT JOIN orders_enriched USING (order_id)
LEFT JOIN products_categorized USING (product_id)
LEFT JOIN sellers_with_region USING (seller_id)
