-- uses: mrr_snapshot
SELECT month_start,
       sum(calculated_mrr) AS total_mrr,
       sum(if(is_first_month AND NOT is_trial, calculated_mrr, 0)) AS new_mrr,
       sum(if(is_last_month, calculated_mrr, 0)) AS churned_mrr,
       count(*) AS total_subscriptions,
       count(*) FILTER (is_first_month) AS new_subscriptions,
       count(*) FILTER (is_last_month) AS churned_subscriptions,
       count(DISTINCT account_id) AS total_accounts,
       sum(if(is_trial, calculated_mrr, 0)) AS trial_mrr,
       sum(if(NOT is_trial, calculated_mrr, 0)) AS paid_mrr,
       count(*) FILTER (is_trial) AS trial_count,
       count(*) FILTER (NOT is_trial) AS paid_count,
       lag(total_mrr) OVER calendar AS prior_month_mrr,
       lag(total_subscriptions) OVER calendar AS prior_month_subscriptions,
       total_mrr - prior_month_mrr AS mrr_change,
       round((100 * mrr_change / nullif(prior_month_mrr, 0))::DECIMAL(38, 10), 2)::DOUBLE AS mrr_growth_rate_pct,
       new_mrr - churned_mrr AS net_new_mrr,
       round((total_mrr / nullif(total_accounts, 0))::DECIMAL(38, 10), 2)::DOUBLE AS avg_mrr_per_account,
       round((paid_mrr / nullif(paid_count, 0))::DECIMAL(38, 10), 2)::DOUBLE AS avg_mrr_per_paid_subscription
FROM mrr_snapshot
GROUP BY month_start
WINDOW calendar AS (ORDER BY month_start)
