SELECT * EXCLUDE (reviews) FROM top_bottom_category_scores
