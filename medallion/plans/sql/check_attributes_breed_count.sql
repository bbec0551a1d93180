SELECT * FROM (
    SELECT (SELECT count(DISTINCT breed_id) FROM gold_breed_attributes)::BIGINT AS attr_breeds,
           (SELECT count(*) FROM gold_breeds)::BIGINT AS gold_breeds_count
) WHERE attr_breeds <> gold_breeds_count
