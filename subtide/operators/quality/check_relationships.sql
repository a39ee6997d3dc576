SELECT child_table, parent_table, missing_key, count(*) AS orphan_rows
FROM (
    SELECT 'subscriptions', 'accounts', account_id FROM subscriptions ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'churn_events', 'accounts', account_id FROM churn_events ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'support_tickets', 'accounts', account_id FROM support_tickets ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'feature_usage', 'subscriptions', subscription_id
    FROM feature_usage ANTI JOIN subscriptions USING (subscription_id)
) AS orphans(child_table, parent_table, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
