SELECT region, orders, mean_days FROM delivery_time_by_region WHERE region <> 'all'
