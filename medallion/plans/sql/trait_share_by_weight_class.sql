WITH c AS (SELECT weight_class, count(*) AS class_breeds FROM gold_classed GROUP BY weight_class)
SELECT g.weight_class, t.trait, count(*)::BIGINT AS num_breeds, c.class_breeds::BIGINT AS class_breeds,
       round(100.0::DOUBLE * count(*) / c.class_breeds * 10) / 10 AS pct_of_class
FROM gold_breed_temperaments t JOIN gold_classed g ON g.breed_id = t.breed_id
JOIN c ON c.weight_class = g.weight_class
GROUP BY g.weight_class, t.trait, c.class_breeds
