SELECT id, _load_id AS load_id, count(*)::BIGINT AS n_rows, list_sort(list(DISTINCT _row_id)) AS row_ids
FROM (SELECT DISTINCT * FROM breed_history WHERE id IS NOT NULL)
GROUP BY id, _load_id HAVING count(*) > 1
