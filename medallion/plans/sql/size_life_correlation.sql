SELECT 'max' AS measure,
       count(*) FILTER (WHERE weight_metric_max_kg IS NOT NULL AND life_span_max_years IS NOT NULL)::BIGINT AS n,
       CASE WHEN stddev_samp(weight_metric_max_kg) FILTER (WHERE life_span_max_years IS NOT NULL) > 0
             AND stddev_samp(life_span_max_years::DOUBLE) FILTER (WHERE weight_metric_max_kg IS NOT NULL) > 0
            THEN covar_samp(weight_metric_max_kg, life_span_max_years::DOUBLE)
                 / (stddev_samp(weight_metric_max_kg) FILTER (WHERE life_span_max_years IS NOT NULL)
                    * stddev_samp(life_span_max_years::DOUBLE) FILTER (WHERE weight_metric_max_kg IS NOT NULL)) END AS correlation
FROM gold_breeds
UNION ALL
SELECT 'midpoint',
       count(*) FILTER (WHERE weight_metric_avg_kg IS NOT NULL AND life_span_avg_years IS NOT NULL)::BIGINT,
       CASE WHEN stddev_samp(weight_metric_avg_kg) FILTER (WHERE life_span_avg_years IS NOT NULL) > 0
             AND stddev_samp(life_span_avg_years) FILTER (WHERE weight_metric_avg_kg IS NOT NULL) > 0
            THEN covar_samp(weight_metric_avg_kg, life_span_avg_years)
                 / (stddev_samp(weight_metric_avg_kg) FILTER (WHERE life_span_avg_years IS NOT NULL)
                    * stddev_samp(life_span_avg_years) FILTER (WHERE weight_metric_avg_kg IS NOT NULL)) END
FROM gold_breeds
