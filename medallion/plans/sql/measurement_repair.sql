WITH offered AS (
    SELECT id, _load_id, _row_id, 'life_span' AS field, 1 AS choice, life_span AS text, 1 AS factor FROM breed_history_scope
    UNION ALL SELECT id, _load_id, _row_id, 'weight_metric', 1, weight__metric, 1 FROM breed_history_scope
    UNION ALL SELECT id, _load_id, _row_id, 'weight_metric', 2, weight__imperial, 0.45359237::DOUBLE FROM breed_history_scope
    UNION ALL SELECT id, _load_id, _row_id, 'height_metric', 1, height__metric, 1 FROM breed_history_scope
    UNION ALL SELECT id, _load_id, _row_id, 'height_metric', 2, height__imperial, 2.54::DOUBLE FROM breed_history_scope
),
converted AS (
    SELECT *, list_transform(regexp_extract_all(text, '[0-9]+(?:\.[0-9]+)?'), lambda x: TRY_CAST(x AS DOUBLE) * factor) AS numbers
    FROM offered
),
ranged AS (
    SELECT *,
        CASE field WHEN 'life_span' THEN TRY_CAST(round(list_min(numbers)) AS BIGINT)::DOUBLE ELSE list_min(numbers) END AS low,
        CASE field WHEN 'life_span' THEN TRY_CAST(round(list_max(numbers)) AS BIGINT)::DOUBLE ELSE list_max(numbers) END AS high
    FROM converted
),
chosen AS (
    SELECT * FROM ranged
    WHERE CASE field WHEN 'life_span' THEN low BETWEEN 1 AND 25 AND high BETWEEN 1 AND 25 ELSE low > 0 AND high > 0 END
    QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY choice, _load_id DESC, _row_id DESC) = 1
),
current_texts AS (
    SELECT id, 'life_span' AS field, life_span AS text,
        coalesce(life_span_min_years BETWEEN 1 AND 25 AND life_span_max_years BETWEEN 1 AND 25, false) AS fits FROM silver_breeds
    UNION ALL SELECT id, 'weight_metric', weight_metric, coalesce(weight_metric_min_kg > 0 AND weight_metric_max_kg > 0, false) FROM silver_breeds
    UNION ALL SELECT id, 'height_metric', height_metric, coalesce(height_metric_min_cm > 0 AND height_metric_max_cm > 0, false) FROM silver_breeds
)
SELECT s.id, s.field, s.text AS current_text, CASE c.choice WHEN 1 THEN 'history' ELSE 'imperial' END AS source,
    c._load_id AS load_id, c.text AS repair_text, c.low AS min_value, c.high AS max_value
FROM current_texts s JOIN chosen c ON c.id IS NOT DISTINCT FROM s.id AND c.field = s.field
WHERE NOT s.fits
