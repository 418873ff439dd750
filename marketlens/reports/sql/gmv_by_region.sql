SELECT period, region, coalesce(sum(price), 0) AS gmv,
       gmv / nullif(sum(sum(price)) OVER (PARTITION BY period), 0) AS gmv_share,
       coalesce(sum(freight_value), 0) AS freight, freight / nullif(gmv, 0) AS freight_ratio
FROM (SELECT *, unnest([purchase_year::VARCHAR, 'all']) AS period FROM sold_items)
WHERE period IS NOT NULL
GROUP BY period, region
