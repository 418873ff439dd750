SELECT p.* EXCLUDE (product_category_name, product_category_name_english),
       p.product_category_name AS product_category_name_pt,
       coalesce(p.product_category_name_english, 'uncategorized') AS product_category_name,
       coalesce(product_department, 'Other') AS product_department
FROM stg_products p
LEFT JOIN category_departments d
  ON d.product_category_name_english = coalesce(p.product_category_name_english, 'uncategorized')
