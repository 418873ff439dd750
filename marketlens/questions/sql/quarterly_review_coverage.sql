SELECT period_start AS quarter_start, coverage
FROM review_coverage WHERE grain = 'quarter' AND year(period_start) = 2017
