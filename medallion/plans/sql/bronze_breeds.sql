SELECT * FROM breed_history
