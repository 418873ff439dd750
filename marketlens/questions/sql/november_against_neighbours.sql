SELECT * FROM black_friday_comparison
