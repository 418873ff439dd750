WITH active AS (
    SELECT quarter_start, seller_id, coalesce(sum(price), 0) AS gmv,
           row_number() OVER (PARTITION BY quarter_start ORDER BY gmv DESC, seller_id)
               <= count(*) OVER (PARTITION BY quarter_start) // 10 AS is_top
    FROM sold_items WHERE seller_id IS NOT NULL AND quarter_start IS NOT NULL
    GROUP BY quarter_start, seller_id
), earlier AS (
    SELECT (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, seller_id,
           gmv AS previous_gmv, is_top AS was_top
    FROM active
), moves AS (
    SELECT *, CASE
        WHEN gmv IS NOT NULL AND previous_gmv IS NOT NULL THEN 'retained'
        WHEN previous_gmv IS NOT NULL THEN 'lost'
        WHEN EXISTS (FROM active a WHERE a.seller_id = q.seller_id
                     AND a.quarter_start < q.quarter_start) THEN 'returned'
        ELSE 'new' END AS movement
    FROM (FROM active FULL JOIN earlier USING (quarter_start, seller_id)) q
), grid AS (
    SELECT day::DATE AS quarter_start, unnest(['retained', 'lost', 'new', 'returned']) AS movement
    FROM generate_series(DATE '2017-04-01', DATE '2018-04-01', INTERVAL 3 MONTH) AS t(day)
)
SELECT quarter_start, movement, count(seller_id) AS sellers, coalesce(sum(gmv), 0) AS gmv,
       coalesce(sum(previous_gmv), 0) AS previous_gmv, count(*) FILTER (was_top) AS top_sellers,
       coalesce(sum(previous_gmv) FILTER (was_top), 0) AS top_previous_gmv
FROM grid LEFT JOIN moves USING (quarter_start, movement)
GROUP BY quarter_start, movement
