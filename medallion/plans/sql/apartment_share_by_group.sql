SELECT breed_group, count(DISTINCT breed_id)::BIGINT AS num_breeds,
       count(DISTINCT CASE WHEN good_for_apartments THEN breed_id END)::BIGINT AS num_apartment_breeds,
       count(DISTINCT CASE WHEN good_for_families THEN breed_id END)::BIGINT AS num_family_breeds,
       round(100.0::DOUBLE * count(DISTINCT CASE WHEN good_for_apartments THEN breed_id END) / count(DISTINCT breed_id) * 10) / 10 AS pct_apartment_breeds
FROM gold_breed_attributes GROUP BY breed_group
