WITH d AS (
    SELECT breed_name, min(id) AS kept_id, list_sort(list(id), 'ASC', 'NULLS LAST') AS ids, count(*)::BIGINT AS n_ids
    FROM silver_breeds WHERE breed_name IS NOT NULL GROUP BY breed_name HAVING count(*) > 1
)
SELECT breed_name, kept_id, list_filter(ids, lambda x: x IS DISTINCT FROM kept_id) AS dropped_ids, n_ids,
       EXISTS (SELECT 1 FROM gold_breeds g WHERE g.breed_id = d.kept_id) AS kept_in_gold
FROM d
