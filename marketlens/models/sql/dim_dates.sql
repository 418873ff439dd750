SELECT range::DATE AS date_day, year(date_day) AS year, quarter(date_day) AS quarter,
       month(date_day) AS month, weekofyear(date_day) AS iso_week, day(date_day) AS day_of_month,
       isodow(date_day) % 7 AS day_of_week,
       date_day - (isodow(date_day) - 1)::INT AS week_start_date,
       make_date(year, month, 1) AS month_start_date,
       make_date(year, 3 * quarter - 2, 1) AS quarter_start_date,
       make_date(year, 1, 1) AS year_start_date,
       printf('%d-Q%d', year, quarter) AS year_quarter,
       printf('%d-%02d', year, month) AS year_month
FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY)
