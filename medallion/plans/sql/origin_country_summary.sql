SELECT s.country_code, count(*)::BIGINT AS num_breeds,
       round(sum(round(g.life_span_avg_years * 10))::DOUBLE / count(g.life_span_avg_years)) / 10 AS avg_life_span_years,
       round(sum(round(g.weight_metric_avg_kg * 10))::DOUBLE / count(g.weight_metric_avg_kg)) / 10 AS avg_weight_kg
FROM gold_breeds g JOIN silver_breeds s ON s.id = g.breed_id
GROUP BY s.country_code
