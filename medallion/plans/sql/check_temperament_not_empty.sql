SELECT id, breed_name FROM silver_breeds
WHERE temperament_list IS NULL OR len(temperament_list) = 0
