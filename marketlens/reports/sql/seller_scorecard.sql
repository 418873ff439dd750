WITH by_item AS (
    SELECT seller_id, count(DISTINCT order_id) AS orders, sum(price) AS gmv,
           avg((delivered_to_carrier_at > shipping_limit_at)::INT) FILTER (is_delivered)
               AS missed_deadline_rate
    FROM sold_items GROUP BY seller_id
), seller_orders AS (
    SELECT DISTINCT seller_id, order_id FROM sold_items
), by_order AS (
    SELECT seller_id, avg(carrier_handoff_days) AS mean_handoff_days,
           avg(is_on_time::INT) AS on_time_rate
    FROM seller_orders JOIN fct_orders USING (order_id) WHERE is_delivered GROUP BY seller_id
), by_review AS (
    SELECT seller_id, count(*) AS reviews, avg((review_score >= 4)::INT) AS csat
    FROM seller_orders JOIN scored_reviews USING (order_id) GROUP BY seller_id
)
SELECT seller_id, coalesce(orders, 0) AS orders, coalesce(gmv, 0) AS gmv, mean_handoff_days,
       on_time_rate, missed_deadline_rate, coalesce(reviews, 0) AS reviews, csat
FROM raw_sellers
LEFT JOIN by_item USING (seller_id)
LEFT JOIN by_order USING (seller_id)
LEFT JOIN by_review USING (seller_id)
