-- uses: mrr_snapshot
SELECT 'Subscription Plan' AS segment_type, plan_tier AS segment_value, month_start,
       sum(calculated_mrr) AS mrr, count(*) AS subscription_count, count(DISTINCT account_id) AS account_count,
       avg(calculated_mrr) AS avg_mrr_per_subscription, sum(seats)::BIGINT AS total_seats,
       round(avg(seats)::DECIMAL(38, 10), 1)::DOUBLE AS avg_seats_per_subscription,
       sum(mrr) OVER (PARTITION BY month_start) AS total_month_mrr,
       round((100 * mrr / nullif(total_month_mrr, 0))::DECIMAL(38, 10), 2)::DOUBLE AS pct_of_total_mrr,
       lag(mrr) OVER (PARTITION BY plan_tier ORDER BY month_start) AS prior_month_mrr,
       mrr - prior_month_mrr AS mrr_change,
       round((100 * mrr_change / nullif(prior_month_mrr, 0))::DECIMAL(38, 10), 2)::DOUBLE AS mrr_growth_rate_pct
FROM mrr_snapshot
WHERE NOT is_trial
GROUP BY plan_tier, month_start
