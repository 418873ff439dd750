SELECT * FROM sellers_with_region
