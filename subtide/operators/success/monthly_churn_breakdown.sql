WITH described AS (
    SELECT date_trunc('month', churn_date)::DATE AS month_start, account_id, churn_flag,
           count(DISTINCT account_id) OVER (PARTITION BY month_start) AS month_total,
           reason_code AS churn_reason, plan_tier, industry, country, referral_source
    FROM churn_events
    LEFT JOIN accounts USING (account_id)
    WHERE account_id IS NOT NULL
)
SELECT month_start, dimension, dimension_value, count(DISTINCT account_id) AS cancelled_accounts,
       count(DISTINCT account_id) FILTER (churn_flag) AS churned_accounts,
       round((100 * cancelled_accounts / month_total)::DECIMAL(38, 10), 2)::DOUBLE AS pct_of_cancelled
FROM described UNPIVOT (dimension_value FOR dimension IN (churn_reason, plan_tier, industry, country, referral_source))
GROUP BY month_start, month_total, dimension, dimension_value
