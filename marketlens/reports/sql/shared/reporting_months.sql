SELECT range::DATE AS month_start FROM range(DATE '2017-01-01', DATE '2018-09-01', INTERVAL 1 MONTH)
