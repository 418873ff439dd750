SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, is_late
FROM reviews_deduped LEFT JOIN fct_orders USING (order_id)
WHERE concat(review_comment_title, review_comment_message) <> ''
