-- uses: stage_accounts, stage_subscriptions, stage_churn_events, stage_feature_usage, stage_support_tickets
-- uses: account_subscription_details, churn_events_by_customer, customer_churn_analysis, retention_metrics
WITH keys(model_name, column_name, ids) AS (
    SELECT 'stage_accounts', 'account_id', list(account_id) FROM stage_accounts
    UNION ALL SELECT 'stage_subscriptions', 'subscription_id', list(subscription_id) FROM stage_subscriptions
    UNION ALL SELECT 'stage_churn_events', 'churn_event_id', list(churn_event_id) FROM stage_churn_events
    UNION ALL SELECT 'stage_feature_usage', 'usage_id', list(usage_id) FROM stage_feature_usage
    UNION ALL SELECT 'stage_support_tickets', 'ticket_id', list(ticket_id) FROM stage_support_tickets
    UNION ALL SELECT 'account_subscription_details', 'account_id', list(account_id) FROM account_subscription_details
    UNION ALL SELECT 'customer_churn_analysis', 'account_id', list(account_id) FROM customer_churn_analysis
    UNION ALL SELECT 'churn_events_by_customer', 'account_id', list(account_id) FROM churn_events_by_customer
    UNION ALL SELECT 'retention_metrics', 'retention_metrics_key', list(retention_metrics_key) FROM retention_metrics
), counted(model_name, failures) AS (
    SELECT model_name, MAP {
        column_name || ' not_null': coalesce(len(ids) - list_count(ids), 0),
        column_name || ' unique': coalesce(len([n FOR n IN map_values(list_histogram(ids)) IF n > 1]), 0)}
    FROM keys
    UNION ALL
    SELECT 'retention_metrics', MAP {'feature_name not_null': count(*) - count(feature_name)} FROM retention_metrics
    UNION ALL
    SELECT 'account_subscription_details', MAP {
        'total_subscriptions not_null': count(*) - count(total_subscriptions),
        'first_subscription_date not_null': count(*) - count(first_subscription_date),
        'last_subscription_date not_null': count(*) - count(last_subscription_date),
        'latest_seats not_null': count(*) - count(latest_seats),
        'upgrade_count not_null': count(*) - count(upgrade_count),
        'downgrade_count not_null': count(*) - count(downgrade_count),
        'latest_plan_tier accepted_values': count(*) FILTER (latest_plan_tier NOT IN ('Basic', 'Pro', 'Enterprise')),
        'latest_seats accepted_range': count(*) FILTER (latest_seats NOT BETWEEN 1 AND 10000),
        'total_subscriptions accepted_range': count(*) FILTER (total_subscriptions < 0),
        'upgrade_count accepted_range': count(*) FILTER (upgrade_count < 0),
        'downgrade_count accepted_range': count(*) FILTER (downgrade_count < 0),
        'first_subscription_date expression_is_true':
            count(*) FILTER (first_subscription_date > last_subscription_date),
        'total_subscriptions expression_is_true': count(*) FILTER (total_subscriptions < 1)}
    FROM account_subscription_details
    UNION ALL
    SELECT 'customer_churn_analysis', MAP {
        'account_name not_null': count(*) - count(account_name),
        'signup_date not_null': count(*) - count(signup_date),
        'seats not_null': count(*) - count(seats),
        'customer_churn_flag not_null': count(*) - count(customer_churn_flag),
        'total_subscriptions not_null': count(*) - count(total_subscriptions),
        'total_tickets not_null': count(*) - count(total_tickets),
        'has_low_satisfaction not_null': count(*) - count(has_low_satisfaction),
        'has_escalations not_null': count(*) - count(has_escalations),
        'high_ticket_volume not_null': count(*) - count(high_ticket_volume),
        'plan_tier accepted_values': count(*) FILTER (plan_tier NOT IN ('Basic', 'Pro', 'Enterprise')),
        'latest_churn_reason accepted_values': count(*) FILTER (customer_churn_flag
            AND latest_churn_reason NOT IN ('budget', 'competitor', 'features', 'support', 'unknown', 'pricing')),
        'seats accepted_range': count(*) FILTER (seats NOT BETWEEN 1 AND 10000),
        'avg_satisfaction_score accepted_range': count(*) FILTER (avg_satisfaction_score NOT BETWEEN 1 AND 5),
        'total_refund_amount accepted_range': count(*) FILTER (total_refund_amount < 0),
        'total_tickets accepted_range': count(*) FILTER (total_tickets < 0),
        'total_subscriptions accepted_range': count(*) FILTER (total_subscriptions < 0),
        'upgrade_count accepted_range': count(*) FILTER (upgrade_count < 0),
        'downgrade_count accepted_range': count(*) FILTER (downgrade_count < 0),
        'total_tickets expression_is_true': count(*) FILTER (total_tickets < 0),
        'customer_churn_date expression_is_true':
            count(*) FILTER (if(customer_churn_flag, customer_churn_date IS NULL, customer_churn_date IS NOT NULL))}
    FROM customer_churn_analysis
)
SELECT model_name, split_part(rule.key, ' ', 1) AS column_name, split_part(rule.key, ' ', 2) AS test_name,
       rule.value AS failures, if(rule.value = 0, 'pass', 'fail') AS status
FROM (SELECT model_name, unnest(map_entries(failures)) AS rule FROM counted)
