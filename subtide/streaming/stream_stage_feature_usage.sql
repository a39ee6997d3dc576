-- uses: stage_feature_usage
FROM stage_feature_usage
