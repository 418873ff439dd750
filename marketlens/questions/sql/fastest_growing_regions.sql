SELECT * FROM regional_quarter_growth
