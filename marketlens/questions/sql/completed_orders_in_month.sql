SELECT count(*) AS orders FROM dated_orders WHERE is_completed AND month_start = '2018-01-01'
