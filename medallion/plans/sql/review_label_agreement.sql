WITH fam AS (
    SELECT breed_id, arg_max(family_ok, (reviewed_at, review_id)) AS verdict
    FROM flag_reviews WHERE family_ok IS NOT NULL GROUP BY breed_id
), apt AS (
    SELECT breed_id, arg_max(apartment_ok, (reviewed_at, review_id)) AS verdict
    FROM flag_reviews WHERE apartment_ok IS NOT NULL GROUP BY breed_id
)
SELECT 'good_for_families' AS flag, g.good_for_families AS rule_value, f.verdict AS review_value, count(*)::BIGINT AS num_breeds
FROM gold_breeds g JOIN fam f ON f.breed_id = g.breed_id GROUP BY 1, 2, 3
UNION ALL
SELECT 'good_for_apartments', g.good_for_apartments, a.verdict, count(*)::BIGINT
FROM gold_breeds g JOIN apt a ON a.breed_id = g.breed_id GROUP BY 1, 2, 3
