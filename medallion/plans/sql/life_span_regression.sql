WITH p AS (SELECT weight_metric_avg_kg AS x, life_span_avg_years AS y FROM gold_breeds
           WHERE weight_metric_avg_kg IS NOT NULL AND life_span_avg_years IS NOT NULL),
s AS (SELECT count(*) AS n, var_samp(x) AS vx, var_samp(y) AS vy, covar_samp(x, y) AS cxy, avg(x) AS mx, avg(y) AS my FROM p)
SELECT n::BIGINT AS n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r_squared
FROM s
