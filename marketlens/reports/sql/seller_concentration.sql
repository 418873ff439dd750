WITH sellers AS (
    SELECT period, coalesce(sum(price), 0) AS gmv
    FROM (SELECT *, unnest([purchase_year || '-Q' || quarter(purchase_date), 'all']) AS period
          FROM sold_items)
    WHERE seller_id IS NOT NULL AND period IS NOT NULL
    GROUP BY period, seller_id
), ladders AS (
    SELECT period, list(gmv ORDER BY gmv DESC) AS ladder, unnest([10, 20])::BIGINT AS top_pct
    FROM sellers GROUP BY period
)
SELECT period, top_pct, len(ladder) AS active_sellers, len(ladder) * top_pct // 100 AS top_sellers,
       coalesce(list_sum(ladder[1:top_sellers]), 0) AS top_gmv, list_sum(ladder) AS total_gmv,
       top_gmv / nullif(total_gmv, 0) AS share
FROM ladders
