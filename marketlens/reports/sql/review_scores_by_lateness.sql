SELECT delivery, review_score,
       MAP {5: 'Excellent', 4: 'Good', 3: 'Neutral', 2: 'Poor',
       1: 'Terrible'}[review_score] AS score_label,
       count(*) AS reviews, reviews / sum(count(*)) OVER (PARTITION BY delivery) AS share
FROM (SELECT review_score,
             unnest([CASE is_late WHEN true THEN 'late' WHEN false THEN 'on_time'
                 ELSE 'not_evaluated' END,
                     'all']) AS delivery
      FROM scored_reviews)
GROUP BY delivery, review_score
