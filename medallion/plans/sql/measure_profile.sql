SELECT column_name, count(v)::BIGINT AS n, min(v) AS min_value, max(v) AS max_value, median(v) AS median_value
FROM (
    SELECT 'life_span_min_years' AS column_name, life_span_min_years::DOUBLE AS v FROM silver_breeds
    UNION ALL SELECT 'life_span_max_years', life_span_max_years::DOUBLE FROM silver_breeds
    UNION ALL SELECT 'life_span_avg_years', life_span_avg_years FROM silver_breeds
    UNION ALL SELECT 'weight_metric_min_kg', weight_metric_min_kg FROM silver_breeds
    UNION ALL SELECT 'weight_metric_max_kg', weight_metric_max_kg FROM silver_breeds
    UNION ALL SELECT 'weight_metric_avg_kg', weight_metric_avg_kg FROM silver_breeds
    UNION ALL SELECT 'height_metric_min_cm', height_metric_min_cm FROM silver_breeds
    UNION ALL SELECT 'height_metric_max_cm', height_metric_max_cm FROM silver_breeds
) GROUP BY column_name
