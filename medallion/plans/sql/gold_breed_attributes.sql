SELECT * FROM gold_breed_attributes
