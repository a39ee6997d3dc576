-- uses: reconcile_endings
WITH busiest AS (
    SELECT account_id FROM subscriptions WHERE account_id IS NOT NULL
    GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1
), records AS (
    FROM (
        SELECT 'SUBSCRIPTIONS' AS section, *, if(end_date IS NULL, 'ACTIVE', 'ENDED') AS subscription_status
        FROM subscriptions
        UNION ALL BY NAME
        SELECT 'CHURN_EVENTS' AS section, * RENAME (reason_code AS churn_reason) FROM churn_events
        UNION ALL BY NAME
        SELECT 'QUALITY_ISSUES' AS section, * RENAME (subscription_end_date AS end_date) FROM reconcile_endings
    )
    SEMI JOIN busiest USING (account_id)
), summary AS (
    SELECT 'SUMMARY' AS section, account_id,
           unnest(['SUBSCRIPTION_DATA', 'CHURN_DATA', 'DATA_QUALITY_ISSUES']) AS analysis_type,
           unnest([count(subscription_status), count(*) FILTER (records.section = 'CHURN_EVENTS'),
                   count(data_quality_issue)]) AS total_subscriptions,
           unnest([count(*) FILTER (subscription_status = 'ENDED'), 0,
                   count(*) FILTER (data_quality_issue = 'NO_CHURN_RECORD')]) AS ended_subscriptions,
           unnest([count(*) FILTER (subscription_status = 'ACTIVE'), 0, 0]) AS active_subscriptions
    FROM records
    GROUP BY account_id
)
SELECT section, account_id, subscription_id, churn_event_id, analysis_type, plan_tier, seats, start_date, end_date,
       subscription_status, upgrade_flag, downgrade_flag, churn_date, churn_reason, refund_amount_usd,
       preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation, data_quality_issue,
       total_subscriptions, ended_subscriptions, active_subscriptions
FROM (FROM records UNION ALL BY NAME FROM summary)
