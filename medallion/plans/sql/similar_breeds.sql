WITH traits AS (
    SELECT breed_id, list_distinct(temperament_list) AS traits, weight_metric_avg_kg AS kg FROM gold_breeds
),
pairs AS (
    SELECT a.breed_id, b.breed_id AS similar_breed_id, round(abs(a.kg - b.kg) * 10) / 10 AS difference,
        len(list_intersect(a.traits, b.traits)) AS shared, len(a.traits) + len(b.traits) AS held
    FROM traits a JOIN traits b ON a.breed_id IS DISTINCT FROM b.breed_id AND list_has_any(a.traits, b.traits)
)
SELECT breed_id, row_number() OVER (PARTITION BY breed_id
        ORDER BY shared / (held - shared) DESC, difference NULLS LAST, similar_breed_id NULLS LAST) AS position,
    similar_breed_id, shared / (held - shared) AS similarity
FROM pairs
QUALIFY position <= 5
