SELECT row_number() OVER (ORDER BY predicted_life_span_years DESC, life_span_max_years DESC, breed_id ASC NULLS LAST)::BIGINT AS position,
       breed_id, breed_name, breed_group, life_span_min_years, life_span_max_years, predicted_life_span_years
FROM (
    SELECT *, round((life_span_min_years::DOUBLE + life_span_max_years::DOUBLE) / 2 * 10) / 10 AS predicted_life_span_years
    FROM gold_breeds WHERE life_span_min_years IS NOT NULL AND life_span_max_years IS NOT NULL
)
ORDER BY position LIMIT 10
