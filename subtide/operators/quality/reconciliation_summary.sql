-- uses: reconcile_endings
FROM (
    SELECT 'SUBSCRIPTION_DATA', count(*), count(end_date), count(*) - count(end_date) FROM subscriptions
    UNION ALL
    SELECT 'CHURN_DATA', count(*), 0, 0 FROM churn_events
    UNION ALL
    SELECT 'DATA_QUALITY_ISSUES', count(*), count(*) - count(churn_event_id), 0 FROM reconcile_endings
) AS totals(analysis_type, total_subscriptions, ended_subscriptions, active_subscriptions)
