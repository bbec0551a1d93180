SELECT id, field, raw_text FROM (
    SELECT id, 'life_span' AS field, life_span AS raw_text FROM silver_breeds
    UNION ALL SELECT id, 'weight_metric', weight_metric FROM silver_breeds
    UNION ALL SELECT id, 'height_metric', height_metric FROM silver_breeds
) WHERE raw_text IS NOT NULL AND NOT regexp_matches(raw_text, '[0-9]+(\.[0-9]+)?')
