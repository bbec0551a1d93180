SELECT id, breed_name, weight_metric, weight_metric_min_kg, weight_metric_max_kg,
       height_metric, height_metric_min_cm, height_metric_max_cm
FROM silver_breeds
WHERE (weight_metric_min_kg IS NOT NULL AND weight_metric_min_kg <= 0)
   OR (weight_metric_max_kg IS NOT NULL AND weight_metric_max_kg <= 0)
   OR (weight_metric_min_kg IS NOT NULL AND weight_metric_max_kg IS NOT NULL AND weight_metric_min_kg > weight_metric_max_kg)
   OR (height_metric_min_cm IS NOT NULL AND height_metric_min_cm <= 0)
   OR (height_metric_max_cm IS NOT NULL AND height_metric_max_cm <= 0)
   OR (height_metric_min_cm IS NOT NULL AND height_metric_max_cm IS NOT NULL AND height_metric_min_cm > height_metric_max_cm)
