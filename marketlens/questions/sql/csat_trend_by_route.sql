SELECT * EXCLUDE (reviews) FROM csat_by_route
