SELECT * FROM gold_breed_groups
