WITH combinations AS (
    SELECT DISTINCT breed_id,
        CASE WHEN by_group THEN breed_group END AS breed_group,
        CASE WHEN by_trait THEN trait END AS trait,
        CASE WHEN by_class THEN weight_class END AS weight_class,
        good_for_families, good_for_apartments, weight_metric_avg_kg, life_span_avg_years
    FROM gold_breed_attributes,
        (SELECT unnest([true, false]) AS by_group), (SELECT unnest([true, false]) AS by_trait), (SELECT unnest([true, false]) AS by_class)
)
SELECT breed_group, trait, weight_class, count(*) AS num_breeds,
    count(*) FILTER (WHERE good_for_families) AS num_family_breeds,
    count(*) FILTER (WHERE good_for_apartments) AS num_apartment_breeds,
    round(sum(round(weight_metric_avg_kg * 10))::DOUBLE / count(weight_metric_avg_kg)) / 10 AS avg_weight_kg,
    round(sum(round(life_span_avg_years * 10))::DOUBLE / count(life_span_avg_years)) / 10 AS avg_life_span_years
FROM combinations
GROUP BY breed_group, trait, weight_class
