SELECT date_trunc('month', churn_date)::DATE AS month_start,
       count(DISTINCT account_id) FILTER (churn_flag) AS churned_accounts,
       count(DISTINCT account_id) AS cancelled_subscriptions,
       count(DISTINCT account_id) FILTER (reason_code = 'budget') AS cancelled_for_budget,
       count(DISTINCT account_id) FILTER (reason_code = 'competitor') AS cancelled_for_competitor,
       count(DISTINCT account_id) FILTER (reason_code = 'features') AS cancelled_for_features,
       count(DISTINCT account_id) FILTER (reason_code = 'pricing') AS cancelled_for_pricing,
       count(DISTINCT account_id) FILTER (reason_code = 'support') AS cancelled_for_support,
       count(DISTINCT account_id) FILTER (reason_code = 'unknown') AS cancelled_for_unknown,
       count(DISTINCT account_id) FILTER (plan_tier = 'Basic') AS cancelled_basic,
       count(DISTINCT account_id) FILTER (plan_tier = 'Enterprise') AS cancelled_enterprise,
       count(DISTINCT account_id) FILTER (plan_tier = 'Pro') AS cancelled_pro,
       sum(refund_amount_usd) AS total_refunds,
       count(DISTINCT account_id) FILTER (preceding_upgrade_flag) AS churned_after_upgrade,
       count(DISTINCT account_id) FILTER (preceding_downgrade_flag) AS churned_after_downgrade
FROM churn_events
LEFT JOIN accounts USING (account_id)
GROUP BY month_start
