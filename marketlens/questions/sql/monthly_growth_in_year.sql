SELECT month_start, gmv, mom_growth AS growth FROM monthly_gmv_growth WHERE year(month_start) = 2017
