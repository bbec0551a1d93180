WITH rates AS (
    SELECT _load_id AS load_id, column_name, bool_or(v IS NOT NULL) AS has_value
    FROM (SELECT * EXCLUDE (_row_id) FROM breed_history)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (id, name, breed_group, bred_for, species_id, origin, country_code,
        description, history, temperament, life_span, weight__imperial, weight__metric, height__imperial,
        height__metric, image__url, perfect_for))
    GROUP BY _load_id, column_name
), lagged AS (
    SELECT *, lag(has_value) OVER (PARTITION BY column_name ORDER BY load_id) AS had,
           lag(load_id) OVER (PARTITION BY column_name ORDER BY load_id) AS previous_load_id
    FROM rates
), log AS (
    SELECT load_id, arg_max(schema_version_hash, inserted_at) AS schema_version_hash FROM load_runs GROUP BY load_id
)
SELECT l.load_id, l.previous_load_id, l.column_name,
       CASE WHEN l.has_value THEN 'appeared' ELSE 'disappeared' END AS change,
       a.schema_version_hash, b.schema_version_hash AS previous_schema_version_hash
FROM lagged l LEFT JOIN log a ON a.load_id = l.load_id LEFT JOIN log b ON b.load_id = l.previous_load_id
WHERE l.had IS NOT NULL AND l.had <> l.has_value
