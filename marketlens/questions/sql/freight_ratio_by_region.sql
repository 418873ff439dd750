SELECT region, freight_ratio FROM gmv_by_region WHERE period = 'all'
