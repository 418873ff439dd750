SELECT * EXCLUDE (quarter_start) FROM delivery_time_by_route WHERE quarter_start = '2017-10-01'
