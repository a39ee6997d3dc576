-- uses: month_spine, mrr_snapshot
SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
       datediff('month', signup_date, month_start)::INT AS months_since_signup,
       count(DISTINCT account_id) AS cohort_accounts,
       count(DISTINCT account_id) FILTER (subscription_id IS NOT NULL) AS paying_accounts,
       coalesce(sum(calculated_mrr), 0) AS mrr, paying_accounts / cohort_accounts AS paying_share
FROM accounts
JOIN month_spine ON signup_date <= last_day(month_start)
LEFT JOIN (FROM mrr_snapshot WHERE NOT is_trial) USING (account_id, month_start)
GROUP BY cohort_month, months_since_signup
