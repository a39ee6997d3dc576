-- uses: account_usage
SELECT if(churn_flag, 'churned', 'retained') AS customer_status, feature_name, account_id, count(*) AS usage_events,
       sum(usage_count)::BIGINT AS usage_count, sum(usage_duration_secs)::BIGINT AS usage_duration_secs,
       count(DISTINCT last_day(usage_date)) AS months_with_usage, bool_or(is_beta_feature) AS is_beta_feature
FROM account_usage
JOIN accounts USING (account_id)
GROUP BY ALL
