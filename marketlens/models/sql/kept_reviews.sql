SELECT DISTINCT ON (review_id, order_id)
       review_id, order_id, review_score, review_created_at, review_answered_at
FROM stg_order_reviews
ORDER BY review_created_at NULLS LAST, review_answered_at NULLS LAST, review_score NULLS LAST
