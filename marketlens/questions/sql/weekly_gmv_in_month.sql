SELECT week_start, gmv, if(week_start = '2018-01-01', NULL, growth) AS growth
FROM weekly_gmv_growth WHERE week_start BETWEEN '2018-01-01' AND '2018-01-31'
