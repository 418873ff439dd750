SELECT month_start, gmv FROM best_month_by_gmv WHERE purchase_year = 2017
