WITH counts AS (
    SELECT 'not_null_breed_history_name' AS check_name, (SELECT count(*) FROM breed_history WHERE name IS NULL) AS failures
    UNION ALL SELECT 'not_null_silver_breeds_id', (SELECT count(*) FROM silver_breeds WHERE id IS NULL)
    UNION ALL SELECT 'not_null_silver_breeds_breed_name', (SELECT count(*) FROM silver_breeds WHERE breed_name IS NULL)
    UNION ALL SELECT 'not_null_silver_breeds_breed_group', (SELECT count(*) FROM silver_breeds WHERE breed_group IS NULL)
    UNION ALL SELECT 'not_null_silver_breeds_species_id', (SELECT count(*) FROM silver_breeds WHERE species_id IS NULL)
    UNION ALL SELECT 'not_null_silver_breeds_image_url', (SELECT count(*) FROM silver_breeds WHERE image_url IS NULL)
    UNION ALL SELECT 'not_null_gold_breeds_breed_id', (SELECT count(*) FROM gold_breeds WHERE breed_id IS NULL)
    UNION ALL SELECT 'not_null_gold_breeds_breed_name', (SELECT count(*) FROM gold_breeds WHERE breed_name IS NULL)
    UNION ALL SELECT 'not_null_gold_breeds_excluded_id', (SELECT count(*) FROM gold_breeds_excluded WHERE id IS NULL)
    UNION ALL SELECT 'not_null_gold_breeds_excluded_exclusion_reasons', (SELECT count(*) FROM gold_breeds_excluded WHERE exclusion_reasons IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_groups_breed_id', (SELECT count(*) FROM gold_breed_groups WHERE breed_id IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_groups_breed_name', (SELECT count(*) FROM gold_breed_groups WHERE breed_name IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_groups_breed_group', (SELECT count(*) FROM gold_breed_groups WHERE breed_group IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_temperaments_breed_id', (SELECT count(*) FROM gold_breed_temperaments WHERE breed_id IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_temperaments_breed_name', (SELECT count(*) FROM gold_breed_temperaments WHERE breed_name IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_temperaments_trait', (SELECT count(*) FROM gold_breed_temperaments WHERE trait IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_attributes_breed_id', (SELECT count(*) FROM gold_breed_attributes WHERE breed_id IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_attributes_breed_name', (SELECT count(*) FROM gold_breed_attributes WHERE breed_name IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_attributes_breed_group', (SELECT count(*) FROM gold_breed_attributes WHERE breed_group IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_attributes_trait', (SELECT count(*) FROM gold_breed_attributes WHERE trait IS NULL)
    UNION ALL SELECT 'not_null_gold_breed_attributes_weight_class', (SELECT count(*) FROM gold_breed_attributes WHERE weight_class IS NULL)
    UNION ALL SELECT 'not_null_gold_weight_class_summary_weight_class', (SELECT count(*) FROM gold_weight_class_summary WHERE weight_class IS NULL)
    UNION ALL SELECT 'not_null_gold_weight_class_summary_num_breeds', (SELECT count(*) FROM gold_weight_class_summary WHERE num_breeds IS NULL)
    UNION ALL SELECT 'not_null_gold_weight_class_summary_avg_life_span_years', (SELECT count(*) FROM gold_weight_class_summary WHERE avg_life_span_years IS NULL)
    UNION ALL SELECT 'unique_silver_breeds_id', (SELECT count(*) FROM (SELECT id FROM silver_breeds WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'unique_silver_breeds_breed_name', (SELECT count(*) FROM (SELECT breed_name FROM silver_breeds WHERE breed_name IS NOT NULL GROUP BY breed_name HAVING count(*) > 1))
    UNION ALL SELECT 'unique_gold_breeds_breed_id', (SELECT count(*) FROM (SELECT breed_id FROM gold_breeds WHERE breed_id IS NOT NULL GROUP BY breed_id HAVING count(*) > 1))
    UNION ALL SELECT 'unique_gold_breeds_breed_name', (SELECT count(*) FROM (SELECT breed_name FROM gold_breeds WHERE breed_name IS NOT NULL GROUP BY breed_name HAVING count(*) > 1))
    UNION ALL SELECT 'unique_gold_breeds_excluded_id', (SELECT count(*) FROM (SELECT id FROM gold_breeds_excluded WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'accepted_values_silver_breeds_good_for_families', (SELECT count(DISTINCT good_for_families) FROM silver_breeds WHERE good_for_families NOT IN (true, false))
    UNION ALL SELECT 'accepted_values_silver_breeds_good_for_apartments', (SELECT count(DISTINCT good_for_apartments) FROM silver_breeds WHERE good_for_apartments NOT IN (true, false))
    UNION ALL SELECT 'accepted_values_gold_weight_class_summary_weight_class', (SELECT count(DISTINCT weight_class) FROM gold_weight_class_summary
        WHERE weight_class NOT IN ('Small (<=10kg)', 'Medium (10-25kg)', 'Large (25-45kg)', 'Giant (>45kg)', 'Unknown'))
    UNION ALL SELECT 'relationships_gold_breeds_breed_id', (SELECT count(*) FROM gold_breeds g WHERE breed_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM silver_breeds s WHERE s.id = g.breed_id))
    UNION ALL SELECT 'check_life_span_bounds', (SELECT count(*) FROM silver_breeds
        WHERE (life_span_min_years IS NOT NULL AND (life_span_min_years < 1 OR life_span_min_years > 25))
           OR (life_span_max_years IS NOT NULL AND (life_span_max_years < 1 OR life_span_max_years > 25))
           OR (life_span_min_years IS NOT NULL AND life_span_max_years IS NOT NULL AND life_span_min_years > life_span_max_years))
    UNION ALL SELECT 'check_body_size_bounds', (SELECT count(*) FROM silver_breeds
        WHERE (weight_metric_min_kg IS NOT NULL AND weight_metric_min_kg <= 0) OR (weight_metric_max_kg IS NOT NULL AND weight_metric_max_kg <= 0)
           OR (weight_metric_min_kg IS NOT NULL AND weight_metric_max_kg IS NOT NULL AND weight_metric_min_kg > weight_metric_max_kg)
           OR (height_metric_min_cm IS NOT NULL AND height_metric_min_cm <= 0) OR (height_metric_max_cm IS NOT NULL AND height_metric_max_cm <= 0)
           OR (height_metric_min_cm IS NOT NULL AND height_metric_max_cm IS NOT NULL AND height_metric_min_cm > height_metric_max_cm))
    UNION ALL SELECT 'check_temperament_not_empty', (SELECT count(*) FROM silver_breeds WHERE temperament_list IS NULL OR len(temperament_list) = 0)
    UNION ALL SELECT 'check_silver_accounted_once', (SELECT count(*) FROM (
        SELECT s.id FROM (SELECT id FROM silver_breeds) s
        LEFT JOIN (SELECT breed_id AS id FROM gold_breeds UNION ALL SELECT id FROM gold_breeds_excluded) a ON a.id = s.id
        GROUP BY s.id HAVING count(a.id) <> 1))
    UNION ALL SELECT 'check_attributes_breed_count', (SELECT count(*) FROM (
        SELECT 1 WHERE (SELECT count(DISTINCT breed_id) FROM gold_breed_attributes) <> (SELECT count(*) FROM gold_breeds)))
)
SELECT check_name AS "check",
       CASE WHEN check_name = 'unique_silver_breeds_breed_name' THEN 'warn' ELSE 'error' END AS severity,
       failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
