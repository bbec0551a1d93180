SELECT * FROM gold_weight_class_summary
