WITH longform AS (
    SELECT * FROM (SELECT * EXCLUDE (_row_id) FROM breed_history)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (id, name, breed_group, bred_for, species_id, origin, country_code,
        description, history, temperament, life_span, weight__imperial, weight__metric, height__imperial,
        height__metric, image__url, perfect_for))
)
SELECT column_name, min(_load_id) FILTER (WHERE v IS NOT NULL) AS first_load_id,
       max(_load_id) FILTER (WHERE v IS NOT NULL) AS last_load_id, count(v)::BIGINT AS non_null_rows
FROM longform GROUP BY column_name
