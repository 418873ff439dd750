SELECT day_of_week, aov FROM aov_by_weekday
