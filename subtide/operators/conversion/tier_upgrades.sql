SELECT subscription_id, date_trunc('month', start_date)::DATE AS upgrade_month, referral_source, account_id,
       lag(term.plan_tier) OVER (PARTITION BY account_id ORDER BY start_date NULLS FIRST, subscription_id)
           AS previous_tier,
       term.plan_tier AS current_tier,
       (previous_tier || '>' || current_tier IN ('Basic>Pro', 'Basic>Enterprise', 'Pro>Enterprise')) IS TRUE
           AS is_upgrade
FROM subscriptions AS term
JOIN accounts USING (account_id)
WHERE upgrade_flag AND NOT term.is_trial
