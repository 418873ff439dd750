WITH months AS (
    SELECT month_start,
           (SELECT coalesce(sum(price), 0) FROM sold_items i WHERE i.month_start = m.month_start)
               AS gmv,
           (SELECT count(*) FROM dated_orders o
               WHERE o.month_start = m.month_start AND is_completed) AS orders,
           (SELECT avg((review_score >= 4)::INT) FROM scored_reviews r
               WHERE r.month_start = m.month_start) AS csat
    FROM (SELECT make_date(2017, unnest([10, 11, 12]), 1) AS month_start) m
)
SELECT m.*, (peak.gmv - m.gmv) / nullif(m.gmv, 0) AS gmv_lift,
       (peak.orders - m.orders) / nullif(m.orders, 0) AS orders_lift,
       (peak.csat - m.csat) / nullif(m.csat, 0) AS csat_lift
FROM months m LEFT JOIN months peak ON month(peak.month_start) = 11 AND month(m.month_start) <> 11
