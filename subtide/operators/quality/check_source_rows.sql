WITH verdicts AS (
    SELECT 'accounts' AS table_name, account_id AS record_id, MAP {
        'account_name not_null': account_name IS NOT NULL,
        'signup_date not_null': signup_date IS NOT NULL,
        'seats not_null': seats IS NOT NULL,
        'churn_flag not_null': churn_flag IS NOT NULL,
        'plan_tier accepted_values': plan_tier IN ('Basic', 'Pro', 'Enterprise'),
        'seats accepted_range': seats BETWEEN 1 AND 10000} AS passes
    FROM accounts
    UNION ALL
    SELECT 'subscriptions', subscription_id, MAP {
        'account_id not_null': account_id IS NOT NULL,
        'start_date not_null': start_date IS NOT NULL,
        'plan_tier accepted_values': plan_tier IN ('Basic', 'Pro', 'Enterprise'),
        'billing_frequency accepted_values': billing_frequency IN ('monthly', 'annual'),
        'seats accepted_range': seats BETWEEN 1 AND 10000,
        'mrr_amount accepted_range': mrr_amount >= 0 OR is_trial IS NOT FALSE,
        'end_date expression_is_true': end_date >= start_date,
        'arr_amount expression_is_true': abs(arr_amount - 12 * mrr_amount) <= 0.005}
    FROM subscriptions
    UNION ALL
    SELECT 'churn_events', churn_event_id, MAP {
        'account_id not_null': account_id IS NOT NULL,
        'churn_date not_null': churn_date IS NOT NULL,
        'reason_code accepted_values':
            reason_code IN ('budget', 'competitor', 'features', 'support', 'unknown', 'pricing'),
        'refund_amount_usd accepted_range': refund_amount_usd >= 0}
    FROM churn_events
    UNION ALL
    SELECT 'support_tickets', ticket_id, MAP {
        'account_id not_null': account_id IS NOT NULL,
        'submitted_at not_null': submitted_at IS NOT NULL,
        'priority accepted_values': priority IN ('low', 'normal', 'high', 'critical'),
        'satisfaction_score accepted_range': satisfaction_score BETWEEN 1 AND 5,
        'closed_at expression_is_true': closed_at >= submitted_at}
    FROM support_tickets
)
SELECT table_name, record_id, split_part(rule.key, ' ', 1) AS column_name, split_part(rule.key, ' ', 2) AS test_name
FROM (SELECT table_name, record_id, unnest(map_entries(passes)) AS rule FROM verdicts)
WHERE NOT rule.value
