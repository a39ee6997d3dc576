-- uses: mrr_snapshot
SELECT 'Customer Industry' AS segment_type, industry AS segment_value, month_start,
       sum(calculated_mrr) AS mrr, count(*) AS subscription_count, count(DISTINCT account_id) AS account_count,
       avg(calculated_mrr) AS avg_mrr_per_subscription,
       count(*) FILTER (paid.plan_tier = 'Enterprise') AS enterprise_count,
       count(*) FILTER (paid.plan_tier = 'Pro') AS pro_count,
       count(*) FILTER (paid.plan_tier = 'Basic') AS basic_count,
       lag(mrr) OVER (PARTITION BY industry ORDER BY month_start) AS prior_month_mrr,
       mrr - prior_month_mrr AS mrr_change,
       round((100 * mrr_change / nullif(prior_month_mrr, 0))::DECIMAL(38, 10), 2)::DOUBLE AS mrr_growth_rate_pct
FROM (FROM mrr_snapshot WHERE NOT is_trial) AS paid
LEFT JOIN accounts USING (account_id)
GROUP BY industry, month_start
