WITH cells AS (
    UNPIVOT breed_history ON name, breed_group, species_id, origin, country_code, description, history, temperament, life_span,
        weight__imperial, weight__metric, height__imperial, height__metric, image__url, perfect_for
    INTO NAME field VALUE value
), newest AS (
    SELECT id, field, value, _load_id, _row_id FROM cells
    QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY _load_id DESC, _row_id DESC) = 1
), loads AS (SELECT DISTINCT id, _load_id FROM breed_history)
SELECT n.id, n.field, n.value, n._load_id AS value_load_id, n._row_id AS value_row_id, count(l._load_id) AS later_loads
FROM newest n
JOIN silver_breeds s ON s.id IS NOT DISTINCT FROM n.id AND (s.load_id <> n._load_id OR s.raw_row_id <> n._row_id)
LEFT JOIN loads l ON l.id IS NOT DISTINCT FROM n.id AND l._load_id > n._load_id
GROUP BY ALL
