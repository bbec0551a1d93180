SELECT weight_class, count(*)::BIGINT AS n_records FROM gold_weight_class_summary
WHERE weight_class IS NOT NULL
  AND weight_class NOT IN ('Small (<=10kg)', 'Medium (10-25kg)', 'Large (25-45kg)', 'Giant (>45kg)', 'Unknown')
GROUP BY weight_class
