SELECT * FROM gold_breeds
