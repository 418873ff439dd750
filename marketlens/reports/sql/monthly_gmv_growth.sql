SELECT month_start, coalesce(sum(price), 0) AS gmv,
       lag(gmv) OVER (ORDER BY month_start) AS previous_gmv,
       (gmv - previous_gmv) / nullif(previous_gmv, 0) AS mom_growth,
       lag(gmv, 12) OVER (ORDER BY month_start) AS prior_year_gmv,
       (gmv - prior_year_gmv) / nullif(prior_year_gmv, 0) AS yoy_growth
FROM reporting_months LEFT JOIN sold_items USING (month_start)
GROUP BY month_start
