SELECT region, gmv, gmv_share AS share FROM gmv_by_region WHERE period = '2017'
