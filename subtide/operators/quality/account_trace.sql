-- uses: stage_accounts
WITH account_fields AS (
    SELECT account_id AS record_id, COLUMNS(*)::VARCHAR FROM stage_accounts
), subscription_fields AS (
    SELECT subscription_id AS record_id, COLUMNS('account_id|plan_tier|seats|_date|grade_flag')::VARCHAR,
           if(end_date IS NULL, 'ACTIVE', 'ENDED') AS subscription_status
    FROM subscriptions
), event_fields AS (
    SELECT churn_event_id AS record_id, COLUMNS('account_id|churn_date|preceding_|is_reactivation')::VARCHAR,
           reason_code AS churn_reason, round(refund_amount_usd::DECIMAL(38, 10), 2)::VARCHAR AS refund_amount_usd
    FROM churn_events
)
SELECT account_id, source_table, record_id, field_name, field_value
FROM (
    SELECT 'accounts' AS source_table, *
    FROM account_fields UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (* EXCLUDE (record_id, account_id)))
    UNION ALL
    SELECT 'subscriptions', *
    FROM subscription_fields UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (* EXCLUDE (record_id, account_id)))
    UNION ALL
    SELECT 'churn_events', *
    FROM event_fields UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (* EXCLUDE (record_id, account_id)))
)
WHERE account_id IS NOT NULL
