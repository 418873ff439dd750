SELECT gmv_rank, category, gmv FROM top_categories_by_gmv WHERE purchase_year = 2017
