SELECT * FROM feature_usage QUALIFY count(usage_id) OVER (PARTITION BY usage_id) = 1
