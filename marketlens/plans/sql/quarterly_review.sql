WITH lines AS (
    SELECT quarter_start, region, category, order_id, is_completed, is_on_time,
           coalesce(sum(price), 0) AS price
    FROM ordered_items WHERE purchase_date BETWEEN '2017-01-01' AND '2018-08-31' GROUP BY ALL
), opinions AS (
    SELECT order_id, count(*) AS reviews, count(*) FILTER (review_score >= 4) AS positive
    FROM scored_reviews GROUP BY order_id
)
SELECT quarter_start, region, category, coalesce(sum(price) FILTER (is_completed), 0) AS gmv,
       gmv::DOUBLE / nullif(count(*) FILTER (is_completed), 0) AS aov,
       avg(is_on_time::INTEGER) AS on_time_rate, sum(positive) / sum(reviews) AS csat
FROM lines LEFT JOIN opinions USING (order_id)
WHERE is_completed OR reviews > 0
GROUP BY quarter_start, region, category
