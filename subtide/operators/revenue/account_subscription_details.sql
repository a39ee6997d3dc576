SELECT account_id, account_name, accounts.churn_flag AS customer_churn_flag,
       count(subscription_id) AS total_subscriptions,
       min(start_date) AS first_subscription_date, max(start_date) AS last_subscription_date,
       last(term.plan_tier ORDER BY start_date NULLS FIRST, subscription_id) AS latest_plan_tier,
       last(term.seats ORDER BY start_date NULLS FIRST, subscription_id) AS latest_seats,
       count(*) FILTER (upgrade_flag) AS upgrade_count, count(*) FILTER (downgrade_flag) AS downgrade_count
FROM accounts
LEFT JOIN subscriptions AS term USING (account_id)
GROUP BY ALL
