SELECT * FROM gold_breed_temperaments
