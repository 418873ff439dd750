SELECT o.*, review_id, review_score
FROM kept_reviews JOIN dated_orders o USING (order_id)
WHERE review_score IS NOT NULL
