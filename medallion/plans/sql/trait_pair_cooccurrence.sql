SELECT a.trait AS trait_a, b.trait AS trait_b, count(*)::BIGINT AS num_breeds
FROM gold_breed_temperaments a JOIN gold_breed_temperaments b ON a.breed_id = b.breed_id AND a.trait < b.trait
GROUP BY a.trait, b.trait
