SELECT product_id, product_category_name,
       (SELECT product_category_name_english FROM category_translation t
        WHERE t.product_category_name = p.product_category_name) AS product_category_name_english,
       * EXCLUDE (product_id, product_category_name)
         RENAME (product_name_lenght AS product_name_length,
                 product_description_lenght AS product_description_length)
FROM raw_products p
