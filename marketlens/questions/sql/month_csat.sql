SELECT avg((review_score >= 4)::INT) AS csat FROM scored_reviews WHERE month_start = '2018-03-01'
