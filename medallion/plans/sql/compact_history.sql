SELECT id, name, breed_group, bred_for, species_id, origin, country_code, description, history, temperament, life_span,
    weight__imperial, weight__metric, height__imperial, height__metric, image__url, perfect_for,
    list({'load_id': _load_id, 'row_id': _row_id} ORDER BY _load_id, _row_id) AS occurrences
FROM breed_history
GROUP BY ALL
