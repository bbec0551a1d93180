-- scope: _load_id <= (SELECT min(_load_id) FROM (SELECT DISTINCT h._load_id FROM breed_history h JOIN load_runs r ON r.load_id = h._load_id AND r.status = 0 ORDER BY 1 DESC LIMIT 2) HAVING count(*) = 2)
SELECT * FROM silver_breeds
