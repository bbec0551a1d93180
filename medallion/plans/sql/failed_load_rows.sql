SELECT * FROM breed_history h
WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.load_id = h._load_id AND r.status = 0)
