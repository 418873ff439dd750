SELECT category, reviews, negative_reviews, negative_reviews / reviews AS dissatisfaction_rate
FROM category_reviews
WHERE reviews >= 50 AND 100 * negative_reviews > 15 * reviews
