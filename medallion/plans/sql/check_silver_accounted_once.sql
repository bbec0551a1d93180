SELECT s.id, count(a.id)::BIGINT AS times_accounted_for
FROM (SELECT id FROM silver_breeds) s
LEFT JOIN (SELECT breed_id AS id FROM gold_breeds UNION ALL SELECT id FROM gold_breeds_excluded) a
  ON a.id = s.id
GROUP BY s.id
HAVING count(a.id) <> 1
