SELECT * RENAME (review_creation_date AS review_created_at,
           review_answer_timestamp AS review_answered_at)
FROM raw_order_reviews
