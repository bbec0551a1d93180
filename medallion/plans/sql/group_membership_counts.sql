WITH n AS (SELECT breed_id, count(*) AS k FROM gold_breed_groups GROUP BY breed_id)
SELECT g.breed_group, count(*)::BIGINT AS num_breeds,
       count(*) FILTER (WHERE n.k > 1)::BIGINT AS num_multi_group_breeds
FROM gold_breed_groups g LEFT JOIN n ON n.breed_id IS NOT DISTINCT FROM g.breed_id
GROUP BY g.breed_group
