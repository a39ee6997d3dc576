-- uses: account_usage
SELECT churn_event_id, churn_events.account_id, churn_date,
       count(*) FILTER (churn_date - usage_date <= 30) AS recent_events,
       count(*) FILTER (churn_date - usage_date > 30) AS earlier_events,
       coalesce(sum(usage_duration_secs) FILTER (churn_date - usage_date <= 30), 0)::BIGINT AS recent_secs,
       coalesce(sum(usage_duration_secs) FILTER (churn_date - usage_date > 30), 0)::BIGINT AS earlier_secs,
       100 * (recent_events - earlier_events) / nullif(earlier_events, 0) AS events_change_pct
FROM churn_events
LEFT JOIN account_usage
    ON account_usage.account_id = churn_events.account_id AND usage_date BETWEEN churn_date - 60 AND churn_date - 1
WHERE churn_events.account_id IS NOT NULL AND churn_date IS NOT NULL
GROUP BY churn_event_id, churn_events.account_id, churn_date
