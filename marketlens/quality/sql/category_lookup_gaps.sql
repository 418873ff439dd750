WITH names AS (
    SELECT product_category_name, product_category_name_english, 1 AS products FROM stg_products
    UNION ALL SELECT *, 0 FROM category_translation
)
SELECT 'no_english_name' AS gap, product_category_name AS category,
       sum(products)::BIGINT AS products
FROM names WHERE product_category_name IS NOT NULL AND product_category_name_english IS NULL
GROUP BY ALL
UNION ALL
SELECT 'no_department', product_category_name_english, sum(products)::BIGINT
FROM names ANTI JOIN category_departments USING (product_category_name_english)
WHERE product_category_name_english <> 'uncategorized'
GROUP BY ALL
UNION ALL
SELECT 'unused_department_entry', product_category_name_english, 0
FROM category_departments ANTI JOIN category_translation USING (product_category_name_english)
WHERE product_category_name_english <> 'uncategorized'
