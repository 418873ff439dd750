SELECT quarter_start, is_intra_state, count(*) AS reviews, avg((review_score >= 4)::INT) AS csat
FROM scored_reviews JOIN (SELECT DISTINCT order_id, is_intra_state
    FROM ordered_items) USING (order_id)
WHERE quarter_start IS NOT NULL AND is_intra_state IS NOT NULL
GROUP BY ALL
