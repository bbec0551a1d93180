SELECT id, breed_name, life_span, life_span_min_years, life_span_max_years
FROM silver_breeds
WHERE (life_span_min_years IS NOT NULL AND (life_span_min_years < 1 OR life_span_min_years > 25))
   OR (life_span_max_years IS NOT NULL AND (life_span_max_years < 1 OR life_span_max_years > 25))
   OR (life_span_min_years IS NOT NULL AND life_span_max_years IS NOT NULL AND life_span_min_years > life_span_max_years)
