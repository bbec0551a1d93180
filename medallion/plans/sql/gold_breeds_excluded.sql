SELECT * FROM gold_breeds_excluded
