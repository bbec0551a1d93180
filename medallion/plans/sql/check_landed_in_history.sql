WITH files AS (
    SELECT load_id, path, json_transform(content, '["JSON"]') AS recs FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS k FROM landing_files
        WHERE load_id IN (SELECT load_id FROM load_runs WHERE status = 0)
    )
    WHERE k = 1 AND json_valid(content) AND json_type(content) = 'ARRAY'
      AND len(list_filter(json_transform(content, '["JSON"]'), lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) = 0
), recs AS (
    SELECT load_id, path, unnest(recs) AS r, unnest(range(len(recs))) AS record_index FROM files
), flat AS (
    SELECT load_id, path, record_index,
        json_extract_string(r, '$.id') AS id,
        json_extract_string(r, '$.name') AS name,
        json_extract_string(r, '$.breed_group') AS breed_group,
        json_extract_string(r, '$.bred_for') AS bred_for,
        json_extract_string(r, '$.species_id') AS species_id,
        json_extract_string(r, '$.origin') AS origin,
        json_extract_string(r, '$.country_code') AS country_code,
        json_extract_string(r, '$.description') AS description,
        json_extract_string(r, '$.history') AS history,
        json_extract_string(r, '$.temperament') AS temperament,
        json_extract_string(r, '$.life_span') AS life_span,
        json_extract_string(r, '$.weight.imperial') AS weight__imperial,
        json_extract_string(r, '$.weight.metric') AS weight__metric,
        json_extract_string(r, '$.height.imperial') AS height__imperial,
        json_extract_string(r, '$.height.metric') AS height__metric,
        json_extract_string(r, '$.image.url') AS image__url,
        json_extract_string(r, '$.perfect_for') AS perfect_for
    FROM recs
)
SELECT f.load_id, f.path, f.record_index, f.id,
    CASE WHEN count(h._load_id) = 0 THEN 'missing' ELSE 'different' END AS problem,
    CASE WHEN count(h._load_id) > 0 THEN list_filter([
            CASE WHEN NOT bool_or(h.id IS NOT DISTINCT FROM f.id) THEN 'id' END,
            CASE WHEN NOT bool_or(h.name IS NOT DISTINCT FROM f.name) THEN 'name' END,
            CASE WHEN NOT bool_or(h.breed_group IS NOT DISTINCT FROM f.breed_group) THEN 'breed_group' END,
            CASE WHEN NOT bool_or(h.bred_for IS NOT DISTINCT FROM f.bred_for) THEN 'bred_for' END,
            CASE WHEN NOT bool_or(h.species_id IS NOT DISTINCT FROM f.species_id) THEN 'species_id' END,
            CASE WHEN NOT bool_or(h.origin IS NOT DISTINCT FROM f.origin) THEN 'origin' END,
            CASE WHEN NOT bool_or(h.country_code IS NOT DISTINCT FROM f.country_code) THEN 'country_code' END,
            CASE WHEN NOT bool_or(h.description IS NOT DISTINCT FROM f.description) THEN 'description' END,
            CASE WHEN NOT bool_or(h.history IS NOT DISTINCT FROM f.history) THEN 'history' END,
            CASE WHEN NOT bool_or(h.temperament IS NOT DISTINCT FROM f.temperament) THEN 'temperament' END,
            CASE WHEN NOT bool_or(h.life_span IS NOT DISTINCT FROM f.life_span) THEN 'life_span' END,
            CASE WHEN NOT bool_or(h.weight__imperial IS NOT DISTINCT FROM f.weight__imperial) THEN 'weight__imperial' END,
            CASE WHEN NOT bool_or(h.weight__metric IS NOT DISTINCT FROM f.weight__metric) THEN 'weight__metric' END,
            CASE WHEN NOT bool_or(h.height__imperial IS NOT DISTINCT FROM f.height__imperial) THEN 'height__imperial' END,
            CASE WHEN NOT bool_or(h.height__metric IS NOT DISTINCT FROM f.height__metric) THEN 'height__metric' END,
            CASE WHEN NOT bool_or(h.image__url IS NOT DISTINCT FROM f.image__url) THEN 'image__url' END,
            CASE WHEN NOT bool_or(h.perfect_for IS NOT DISTINCT FROM f.perfect_for) THEN 'perfect_for' END
        ], lambda c: c IS NOT NULL) END AS differing_columns
FROM flat f LEFT JOIN breed_history h ON h._load_id = f.load_id AND h.id IS NOT DISTINCT FROM f.id
GROUP BY f.load_id, f.path, f.record_index, f.id
HAVING count(h._load_id) = 0 OR NOT bool_or(h.name IS NOT DISTINCT FROM f.name AND h.breed_group IS NOT DISTINCT FROM f.breed_group AND h.bred_for IS NOT DISTINCT FROM f.bred_for AND h.species_id IS NOT DISTINCT FROM f.species_id AND h.origin IS NOT DISTINCT FROM f.origin AND h.country_code IS NOT DISTINCT FROM f.country_code AND h.description IS NOT DISTINCT FROM f.description AND h.history IS NOT DISTINCT FROM f.history AND h.temperament IS NOT DISTINCT FROM f.temperament AND h.life_span IS NOT DISTINCT FROM f.life_span AND h.weight__imperial IS NOT DISTINCT FROM f.weight__imperial AND h.weight__metric IS NOT DISTINCT FROM f.weight__metric AND h.height__imperial IS NOT DISTINCT FROM f.height__imperial AND h.height__metric IS NOT DISTINCT FROM f.height__metric AND h.image__url IS NOT DISTINCT FROM f.image__url AND h.perfect_for IS NOT DISTINCT FROM f.perfect_for)
