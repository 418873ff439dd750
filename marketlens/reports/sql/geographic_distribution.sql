WITH everyone AS (
    SELECT true AS buys, [customer_state, customer_region] AS places
    FROM dim_customers WHERE customer_unique_id IS NOT NULL
    UNION ALL SELECT false, [seller_state, seller_region] FROM dim_sellers
)
SELECT level, name,
       count(*) FILTER (buys) AS customers,
       customers / (SELECT nullif(count(*), 0) FROM everyone WHERE buys) AS customer_share,
       count(*) FILTER (NOT buys) AS sellers,
       sellers / (SELECT nullif(count(*), 0) FROM raw_sellers) AS seller_share
FROM (SELECT buys, unnest(['state', 'region']) AS level, unnest(places) AS name FROM everyone)
GROUP BY level, name
