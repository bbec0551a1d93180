SELECT row_number() OVER (ORDER BY count(*) DESC, trait ASC)::BIGINT AS position,
       trait, count(*)::BIGINT AS num_breeds,
       round(100.0::DOUBLE * count(*) / (SELECT count(*) FROM gold_breeds) * 10) / 10 AS pct_of_breeds
FROM gold_breed_temperaments GROUP BY trait
