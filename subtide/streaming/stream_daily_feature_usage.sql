SELECT usage_date, feature_name, if(accounts.churn_flag, 'churned', 'retained') AS customer_status,
       count(*) AS usage_events, coalesce(sum(usage_count), 0)::BIGINT AS usage_count,
       coalesce(sum(usage_duration_secs), 0)::BIGINT AS usage_duration_secs,
       coalesce(sum(error_count), 0)::BIGINT AS error_count
FROM (SELECT DISTINCT * FROM feature_usage WHERE usage_id IS NOT NULL AND usage_date IS NOT NULL)
JOIN subscriptions USING (subscription_id)
JOIN accounts USING (account_id)
GROUP BY ALL
