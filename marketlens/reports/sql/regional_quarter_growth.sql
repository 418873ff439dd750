WITH grid AS (
    SELECT region, make_date(2017, unnest([1, 4, 7, 10]), 1) AS quarter_start
    FROM (SELECT DISTINCT region FROM sold_items WHERE purchase_year = 2017)
), totals AS (
    SELECT quarter_start, region, coalesce(sum(price), 0) AS gmv,
           lag(gmv) OVER (PARTITION BY region ORDER BY quarter_start) AS previous
    FROM grid LEFT JOIN sold_items USING (region, quarter_start)
    GROUP BY quarter_start, region
)
SELECT quarter_start, region, gmv, (gmv - previous) / nullif(previous, 0) AS growth,
       row_number() OVER (PARTITION BY quarter_start ORDER BY growth DESC NULLS LAST, region)
           AS growth_rank
FROM totals
