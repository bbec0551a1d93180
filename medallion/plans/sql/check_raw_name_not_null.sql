SELECT * FROM breed_history WHERE name IS NULL
