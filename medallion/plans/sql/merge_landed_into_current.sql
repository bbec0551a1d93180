-- scope-plus: load_snapshot_append
SELECT * FROM silver_breeds
