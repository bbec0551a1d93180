SELECT breed_id FROM gold_breeds g
WHERE breed_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_breeds s WHERE s.id = g.breed_id)
