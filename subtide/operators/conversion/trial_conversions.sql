SELECT date_trunc('month', start_date)::DATE AS conversion_month, referral_source, account_id,
       min(start_date) FILTER (term.is_trial) AS trial_start_date,
       min(start_date) FILTER (NOT term.is_trial) AS paid_start_date,
       min(term.plan_tier) FILTER (NOT term.is_trial) AS first_paid_tier
FROM subscriptions AS term
JOIN accounts USING (account_id)
GROUP BY ALL
HAVING trial_start_date IS NOT NULL
