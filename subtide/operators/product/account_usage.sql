-- uses: stage_feature_usage
SELECT stage_feature_usage.*, account_id
FROM stage_feature_usage
JOIN subscriptions USING (subscription_id)
WHERE account_id IS NOT NULL
