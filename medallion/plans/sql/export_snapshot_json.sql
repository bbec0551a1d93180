WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS k
    FROM landing_files WHERE load_id = (SELECT max(load_id) FROM landing_files)
), recs AS (
    SELECT unnest(json_transform(content, '["JSON"]')) AS r FROM ranked
    WHERE k = 1 AND json_valid(content) AND json_type(content) = 'ARRAY'
      AND len(list_filter(json_transform(content, '["JSON"]'), lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) = 0
)
SELECT json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.name') AS name,
       json_extract_string(r, '$.breed_group') AS breed_group, json_extract_string(r, '$.bred_for') AS bred_for,
       json_extract_string(r, '$.temperament') AS temperament, json_extract_string(r, '$.life_span') AS life_span,
       json_extract_string(r, '$.perfect_for') AS perfect_for,
       CASE WHEN json_type(r, '$.weight') = 'OBJECT' THEN struct_pack(imperial := json_extract_string(r, '$.weight.imperial'), metric := json_extract_string(r, '$.weight.metric')) END AS weight,
       CASE WHEN json_type(r, '$.height') = 'OBJECT' THEN struct_pack(imperial := json_extract_string(r, '$.height.imperial'), metric := json_extract_string(r, '$.height.metric')) END AS height,
       CASE WHEN json_type(r, '$.image') = 'OBJECT' THEN struct_pack(url := json_extract_string(r, '$.image.url')) END AS image
FROM recs
