SELECT * EXCLUDE (product_name_length, product_description_length) FROM products_categorized
