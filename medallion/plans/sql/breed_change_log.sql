WITH running AS (
    SELECT id, _load_id, _row_id,
        last_value(name IGNORE NULLS) OVER w AS name,
        last_value(breed_group IGNORE NULLS) OVER w AS breed_group,
        last_value(species_id IGNORE NULLS) OVER w AS species_id,
        last_value(origin IGNORE NULLS) OVER w AS origin,
        last_value(country_code IGNORE NULLS) OVER w AS country_code,
        last_value(description IGNORE NULLS) OVER w AS description,
        last_value(history IGNORE NULLS) OVER w AS history,
        last_value(temperament IGNORE NULLS) OVER w AS temperament,
        last_value(life_span IGNORE NULLS) OVER w AS life_span,
        last_value(weight__imperial IGNORE NULLS) OVER w AS weight__imperial,
        last_value(weight__metric IGNORE NULLS) OVER w AS weight__metric,
        last_value(height__imperial IGNORE NULLS) OVER w AS height__imperial,
        last_value(height__metric IGNORE NULLS) OVER w AS height__metric,
        last_value(image__url IGNORE NULLS) OVER w AS image__url,
        last_value(perfect_for IGNORE NULLS) OVER w AS perfect_for,
        row_number() OVER (PARTITION BY id, _load_id ORDER BY _row_id DESC) AS rn
    FROM breed_history WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY _load_id, _row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), merged_asof AS (
    SELECT * EXCLUDE (rn, _row_id) FROM running WHERE rn = 1
), longform AS (
    SELECT * FROM merged_asof UNPIVOT INCLUDE NULLS (new_value FOR field IN (name, breed_group, species_id, origin,
        country_code, description, history, temperament, life_span, weight__imperial, weight__metric,
        height__imperial, height__metric, image__url, perfect_for))
), lagged AS (
    SELECT id, field, _load_id AS load_id,
           lag(new_value) OVER (PARTITION BY id, field ORDER BY _load_id) AS old_value, new_value
    FROM longform
)
SELECT id, field, load_id, old_value, new_value FROM lagged WHERE old_value IS DISTINCT FROM new_value
