SELECT avg(is_on_time::INT) AS on_time_rate FROM dated_orders WHERE quarter_start = '2018-01-01'
