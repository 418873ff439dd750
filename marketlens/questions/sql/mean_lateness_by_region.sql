SELECT * FROM days_late_by_region WHERE region <> 'all'
