WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS k FROM landing_files
), firsts AS (
    SELECT *,
        CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY'
              AND len(list_filter(json_transform(content, '["JSON"]'), lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) = 0
             THEN json_transform(content, '["JSON"]') END AS recs
    FROM ranked WHERE k = 1
)
SELECT file_id, path, load_id, 'duplicate file' AS reason, NULL::BIGINT AS record_index FROM ranked WHERE k > 1
UNION ALL
SELECT file_id, path, load_id, CASE WHEN recs IS NULL THEN 'unparseable' ELSE 'empty' END, NULL::BIGINT
FROM firsts WHERE recs IS NULL OR len(recs) = 0
UNION ALL
SELECT file_id, path, load_id, 'missing id', i::BIGINT
FROM (SELECT file_id, path, load_id, unnest(recs) AS r, unnest(range(len(recs))) AS i FROM firsts WHERE len(recs) > 0)
WHERE json_extract_string(r, '$.id') IS NULL
