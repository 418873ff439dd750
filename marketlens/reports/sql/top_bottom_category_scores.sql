WITH sides AS (
    SELECT category, coalesce(sum(price), 0) AS gmv, unnest(['top', 'bottom']) AS side
    FROM sold_items GROUP BY category
)
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY if(side = 'top', -gmv, gmv), category)
           AS side_rank,
       category, gmv, coalesce(reviews, 0) AS reviews, mean_score
FROM sides LEFT JOIN category_reviews USING (category)
QUALIFY side_rank <= 5
