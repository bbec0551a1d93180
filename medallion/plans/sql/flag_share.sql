SELECT 'good_for_families' AS flag, count(*) FILTER (WHERE good_for_families)::BIGINT AS num_breeds,
       count(*)::BIGINT AS total_breeds,
       CASE WHEN count(*) > 0 THEN round(100.0::DOUBLE * count(*) FILTER (WHERE good_for_families) / count(*) * 10) / 10 END AS pct_of_breeds
FROM gold_breeds
UNION ALL
SELECT 'good_for_apartments', count(*) FILTER (WHERE good_for_apartments)::BIGINT, count(*)::BIGINT,
       CASE WHEN count(*) > 0 THEN round(100.0::DOUBLE * count(*) FILTER (WHERE good_for_apartments) / count(*) * 10) / 10 END
FROM gold_breeds
