-- uses: stage_accounts, stage_subscriptions, stage_churn_events, stage_feature_usage, stage_support_tickets
-- uses: account_subscription_details, support_metrics_by_account, retention_metrics, day_spine, mrr_snapshot
-- uses: monthly_recurring_revenue, mrr_by_industry, mrr_by_plan, mrr_by_segments, monthly_active_accounts
-- uses: conversion_metrics, conversion_by_referral_source, churn_events_by_customer, customer_churn_analysis
-- uses: monthly_churned_accounts, monthly_support_metrics, monthly_churn_metrics
FROM (VALUES
    ('stage_accounts', 'view', (SELECT count(*) FROM stage_accounts)),
    ('stage_subscriptions', 'view', (SELECT count(*) FROM stage_subscriptions)),
    ('stage_churn_events', 'view', (SELECT count(*) FROM stage_churn_events)),
    ('stage_feature_usage', 'view', (SELECT count(*) FROM stage_feature_usage)),
    ('stage_support_tickets', 'view', (SELECT count(*) FROM stage_support_tickets)),
    ('account_subscription_details', 'view', (SELECT count(*) FROM account_subscription_details)),
    ('support_metrics_by_account', 'view', (SELECT count(*) FROM support_metrics_by_account)),
    ('retention_metrics', 'table', (SELECT count(*) FROM retention_metrics)),
    ('day_spine', 'table', (SELECT count(*) FROM day_spine)),
    ('mrr_snapshot', 'table', (SELECT count(*) FROM mrr_snapshot)),
    ('monthly_recurring_revenue', 'table', (SELECT count(*) FROM monthly_recurring_revenue)),
    ('mrr_by_industry', 'table', (SELECT count(*) FROM mrr_by_industry)),
    ('mrr_by_plan', 'table', (SELECT count(*) FROM mrr_by_plan)),
    ('mrr_by_segments', 'table', (SELECT count(*) FROM mrr_by_segments)),
    ('monthly_active_accounts', 'table', (SELECT count(*) FROM monthly_active_accounts)),
    ('conversion_metrics', 'table', (SELECT count(*) FROM conversion_metrics)),
    ('conversion_by_referral_source', 'table', (SELECT count(*) FROM conversion_by_referral_source)),
    ('churn_events_by_customer', 'table', (SELECT count(*) FROM churn_events_by_customer)),
    ('customer_churn_analysis', 'table', (SELECT count(*) FROM customer_churn_analysis)),
    ('monthly_churned_accounts', 'table', (SELECT count(*) FROM monthly_churned_accounts)),
    ('monthly_support_metrics', 'table', (SELECT count(*) FROM monthly_support_metrics)),
    ('monthly_churn_metrics', 'table', (SELECT count(*) FROM monthly_churn_metrics))
) AS built(model_name, materialization, row_count)
