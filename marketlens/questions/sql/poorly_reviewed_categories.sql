SELECT * EXCLUDE (negative_reviews) FROM dissatisfied_categories
