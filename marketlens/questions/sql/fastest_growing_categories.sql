SELECT * FROM category_half_year_growth
