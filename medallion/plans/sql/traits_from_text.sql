WITH known AS (
    SELECT DISTINCT trait FROM (SELECT unnest(temperament_list) AS trait FROM silver_breeds)
    WHERE regexp_full_match(trait, '\p{L}([\p{L} \-]*\p{L})?')
),
mentions AS (
    SELECT id, breed_name, trait,
        coalesce(regexp_matches(lower(description), '(^|[^\p{L}\p{Nd}])' || trait || '($|[^\p{L}\p{Nd}])'), false) AS in_description,
        coalesce(regexp_matches(lower(history), '(^|[^\p{L}\p{Nd}])' || trait || '($|[^\p{L}\p{Nd}])'), false) AS in_history
    FROM silver_breeds, known
    WHERE NOT list_contains(temperament_list, trait)
)
SELECT * FROM mentions WHERE in_description OR in_history
