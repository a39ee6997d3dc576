-- uses: account_feature_usage
WITH totals AS (
    SELECT customer_status, feature_name, bool_or(is_beta_feature) AS is_beta_feature, count(*) AS users_count,
           (SELECT count(*) FROM accounts WHERE if(churn_flag, 'churned', 'retained') = customer_status)
               AS total_customers,
           sum(usage_events)::BIGINT AS total_usage_events,
           sum(usage_duration_secs)::BIGINT AS total_usage_duration_secs,
           avg(months_with_usage) AS avg_months_with_usage,
           total_usage_events / users_count AS events, total_usage_duration_secs / 60 / users_count AS minutes
    FROM account_feature_usage
    GROUP BY customer_status, feature_name
)
SELECT * EXCLUDE (events, minutes), users_count / total_customers AS penetration_rate,
       events / nullif(max(events) OVER status, 0) AS usage_intensity_score,
       minutes / nullif(max(minutes) OVER status, 0) AS duration_engagement_score,
       avg_months_with_usage / nullif(max(avg_months_with_usage) OVER status, 0) AS frequency_consistency_score,
       minutes AS avg_usage_minutes_per_user
FROM totals
WINDOW status AS (PARTITION BY customer_status)
