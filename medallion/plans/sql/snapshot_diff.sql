WITH loads AS (
    SELECT DISTINCT h._load_id FROM breed_history h
    WHERE EXISTS (SELECT 1 FROM load_runs r WHERE r.load_id = h._load_id AND r.status = 0)
), chain AS (
    SELECT _load_id, lag(_load_id) OVER (ORDER BY _load_id) AS previous_load_id FROM loads
), content AS (
    SELECT _load_id, id,
           list_sort(list(DISTINCT to_json(struct_pack(name, breed_group, bred_for, species_id, origin, country_code,
               description, history, temperament, life_span, weight__imperial, weight__metric, height__imperial,
               height__metric, image__url, perfect_for))::VARCHAR)) AS c
    FROM breed_history WHERE id IS NOT NULL AND _load_id IN (SELECT _load_id FROM loads)
    GROUP BY _load_id, id
)
SELECT ch._load_id AS load_id, ch.previous_load_id,
    (SELECT count(*) FROM content n WHERE n._load_id = ch._load_id
        AND NOT EXISTS (SELECT 1 FROM content p WHERE p._load_id = ch.previous_load_id AND p.id = n.id))::BIGINT AS ids_added,
    (SELECT count(*) FROM content p WHERE p._load_id = ch.previous_load_id
        AND NOT EXISTS (SELECT 1 FROM content n WHERE n._load_id = ch._load_id AND p.id = n.id))::BIGINT AS ids_removed,
    (SELECT count(*) FROM content n JOIN content p ON p.id = n.id
        WHERE n._load_id = ch._load_id AND p._load_id = ch.previous_load_id AND n.c <> p.c)::BIGINT AS ids_changed,
    (SELECT count(*) FROM content n JOIN content p ON p.id = n.id
        WHERE n._load_id = ch._load_id AND p._load_id = ch.previous_load_id AND n.c = p.c)::BIGINT AS ids_unchanged
FROM chain ch WHERE ch.previous_load_id IS NOT NULL
