SELECT r.*, md5(review_id || '-' || order_id) AS review_pk, purchased_at, is_completed,
       review_score >= 4 AS is_positive_review, review_score <= 2 AS is_negative_review
FROM (
    SELECT DISTINCT ON (review_id, order_id) *
    FROM stg_order_reviews
    ORDER BY review_created_at NULLS LAST, review_answered_at NULLS LAST, review_score NULLS LAST,
             review_comment_title NULLS LAST, review_comment_message NULLS LAST
) r LEFT JOIN stg_orders USING (order_id)
