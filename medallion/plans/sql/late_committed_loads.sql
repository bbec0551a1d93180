SELECT a.load_id, a.status::BIGINT AS status, a.inserted_at, count(*)::BIGINT AS newer_committed_before
FROM load_runs a JOIN load_runs b ON b.load_id > a.load_id AND b.inserted_at < a.inserted_at
GROUP BY a.load_id, a.status, a.inserted_at
