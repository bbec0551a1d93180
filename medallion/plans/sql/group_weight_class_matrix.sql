SELECT breed_group, weight_class, count(DISTINCT breed_id)::BIGINT AS num_breeds
FROM gold_breed_attributes GROUP BY breed_group, weight_class
