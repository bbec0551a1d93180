SELECT _row_id, _load_id, id, count(*)::BIGINT AS copies
FROM breed_history GROUP BY id, name, breed_group, bred_for, species_id, origin, country_code, description, history, temperament, life_span, weight__imperial, weight__metric, height__imperial, height__metric, image__url, perfect_for, _load_id, _row_id HAVING count(*) > 1
