SELECT grain, period_start, count(review_score) AS reviews, avg((review_score >= 4)::INT) AS csat,
       avg((review_score <= 2)::INT) AS dissatisfaction_rate
FROM order_periods LEFT JOIN scored_reviews USING (order_id)
GROUP BY grain, period_start
HAVING reviews > 0 OR grain = 'all'
