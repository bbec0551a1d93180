WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS k
    FROM landing_files WHERE load_id = (SELECT max(load_id) FROM landing_files)
), recs AS (
    SELECT unnest(json_transform(content, '["JSON"]')) AS r FROM ranked
    WHERE k = 1 AND json_valid(content) AND json_type(content) = 'ARRAY'
      AND len(list_filter(json_transform(content, '["JSON"]'), lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) = 0
)
SELECT nullif(json_extract_string(r, '$.id'), '') AS id, nullif(json_extract_string(r, '$.name'), '') AS name,
       nullif(json_extract_string(r, '$.breed_group'), '') AS breed_group, nullif(json_extract_string(r, '$.bred_for'), '') AS bred_for,
       nullif(json_extract_string(r, '$.temperament'), '') AS temperament, nullif(json_extract_string(r, '$.life_span'), '') AS life_span,
       nullif(json_extract_string(r, '$.weight.imperial'), '') AS weight_imperial, nullif(json_extract_string(r, '$.weight.metric'), '') AS weight_metric,
       nullif(json_extract_string(r, '$.height.imperial'), '') AS height_imperial, nullif(json_extract_string(r, '$.height.metric'), '') AS height_metric,
       nullif(json_extract_string(r, '$.image.url'), '') AS image_url
FROM recs
