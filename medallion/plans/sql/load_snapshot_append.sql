WITH pending AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS k
    FROM landing_files l
    WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.load_id = l.load_id AND r.status = 0)
), files AS (
    SELECT load_id, path, json_transform(content, '["JSON"]') AS recs FROM pending
    WHERE k = 1 AND json_valid(content) AND json_type(content) = 'ARRAY'
      AND len(list_filter(json_transform(content, '["JSON"]'), lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) = 0
), recs AS (
    SELECT load_id, path, unnest(recs) AS r, unnest(range(len(recs))) AS i FROM files
)
SELECT json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.name') AS name,
       json_extract_string(r, '$.breed_group') AS breed_group, json_extract_string(r, '$.bred_for') AS bred_for,
       json_extract_string(r, '$.species_id') AS species_id, json_extract_string(r, '$.origin') AS origin,
       json_extract_string(r, '$.country_code') AS country_code, json_extract_string(r, '$.description') AS description,
       json_extract_string(r, '$.history') AS history, json_extract_string(r, '$.temperament') AS temperament,
       json_extract_string(r, '$.life_span') AS life_span,
       json_extract_string(r, '$.weight.imperial') AS weight__imperial, json_extract_string(r, '$.weight.metric') AS weight__metric,
       json_extract_string(r, '$.height.imperial') AS height__imperial, json_extract_string(r, '$.height.metric') AS height__metric,
       json_extract_string(r, '$.image.url') AS image__url, json_extract_string(r, '$.perfect_for') AS perfect_for,
       json_extract_string(r, '$.reference_image_id') AS reference_image_id,
       load_id AS _load_id,
       substr(to_base64(unhex(sha256(concat_ws(chr(0), load_id, path, i::VARCHAR)))), 1, 14) AS _row_id
FROM recs
