WITH files AS (
    SELECT json_transform(content, '["JSON"]') AS recs FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS k FROM landing_files
    )
    WHERE k = 1 AND json_valid(content) AND json_type(content) = 'ARRAY'
      AND len(list_filter(json_transform(content, '["JSON"]'), lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) = 0
), landed AS (
    SELECT json_extract_string(r, '$.id') AS id FROM (SELECT unnest(recs) AS r FROM files)
), fetched AS (
    SELECT id FROM breed_history UNION SELECT id FROM landed
), raw AS (SELECT DISTINCT id, true AS here FROM breed_history)
SELECT f.id,
    CASE WHEN raw.here IS NULL THEN 'landed' WHEN s.breed_name IS NULL THEN 'unnamed' WHEN x.exclusion_reasons IS NOT NULL THEN 'quarantined'
         WHEN f.id IN (SELECT breed_id FROM gold_breed_attributes) THEN 'dashboard' ELSE 'accepted' END AS outcome,
    s.breed_name, x.exclusion_reasons
FROM fetched f
LEFT JOIN raw ON raw.id IS NOT DISTINCT FROM f.id
LEFT JOIN silver_breeds s ON s.id IS NOT DISTINCT FROM f.id
LEFT JOIN gold_breeds_excluded x ON x.id IS NOT DISTINCT FROM f.id
