-- Every item of a known order, with all the order's columns.
SELECT o.*, seller_id, seller_state, is_intra_state, shipping_limit_at,
       gmv_amount AS price, freight_amount AS freight_value,
       coalesce(product_category_name, 'uncategorized') AS category,
       coalesce(d.product_department, 'Other') AS department
FROM order_items_enriched
JOIN dated_orders o USING (order_id)
LEFT JOIN category_departments d
  ON product_category_name_english = coalesce(product_category_name, 'uncategorized')
