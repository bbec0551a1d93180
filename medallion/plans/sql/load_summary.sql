WITH d AS (SELECT DISTINCT * FROM breed_history),
firsts AS (SELECT id, min(_load_id) AS first_load FROM breed_history WHERE id IS NOT NULL GROUP BY id),
conf AS (SELECT _load_id, id FROM d WHERE id IS NOT NULL GROUP BY _load_id, id HAVING count(*) > 1)
SELECT h._load_id AS load_id,
    count(*)::BIGINT AS rows,
    count(DISTINCT h.id)::BIGINT AS distinct_ids,
    count(*) FILTER (WHERE h.id IS NULL)::BIGINT AS null_id_rows,
    (count(*) - (SELECT count(*) FROM d WHERE d._load_id = h._load_id))::BIGINT AS repeated_rows,
    (SELECT count(*) FROM conf WHERE conf._load_id = h._load_id)::BIGINT AS conflict_ids,
    count(*) FILTER (WHERE h.name IS NULL)::BIGINT AS null_name_rows,
    (SELECT count(*) FROM firsts f WHERE f.first_load = h._load_id)::BIGINT AS new_ids,
    any_value(r.status)::BIGINT AS status,
    any_value(r.inserted_at) AS inserted_at
FROM breed_history h LEFT JOIN load_runs r ON r.load_id = h._load_id
GROUP BY h._load_id
