SELECT load_id, column_name, rows::BIGINT AS rows, null_rows::BIGINT AS null_rows, null_rows::DOUBLE / rows AS null_share
FROM (
    SELECT _load_id AS load_id, count(*) AS rows,
        count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE name IS NULL) AS name,
        count(*) FILTER (WHERE breed_group IS NULL) AS breed_group, count(*) FILTER (WHERE bred_for IS NULL) AS bred_for,
        count(*) FILTER (WHERE species_id IS NULL) AS species_id, count(*) FILTER (WHERE origin IS NULL) AS origin,
        count(*) FILTER (WHERE country_code IS NULL) AS country_code, count(*) FILTER (WHERE description IS NULL) AS description,
        count(*) FILTER (WHERE history IS NULL) AS history, count(*) FILTER (WHERE temperament IS NULL) AS temperament,
        count(*) FILTER (WHERE life_span IS NULL) AS life_span, count(*) FILTER (WHERE weight__imperial IS NULL) AS weight__imperial,
        count(*) FILTER (WHERE weight__metric IS NULL) AS weight__metric, count(*) FILTER (WHERE height__imperial IS NULL) AS height__imperial,
        count(*) FILTER (WHERE height__metric IS NULL) AS height__metric, count(*) FILTER (WHERE image__url IS NULL) AS image__url,
        count(*) FILTER (WHERE perfect_for IS NULL) AS perfect_for
    FROM breed_history GROUP BY _load_id
) UNPIVOT (null_rows FOR column_name IN (id, name, breed_group, bred_for, species_id, origin, country_code, description,
    history, temperament, life_span, weight__imperial, weight__metric, height__imperial, height__metric, image__url, perfect_for))
