SELECT category, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS negative_reviews,
       avg(review_score) AS mean_score
FROM scored_reviews JOIN (SELECT DISTINCT order_id, category FROM ordered_items) USING (order_id)
GROUP BY category
