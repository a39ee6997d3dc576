WITH ages AS (
    SELECT plan_tier, (least(end_date, DATE '2024-09-30') - start_date)::INT AS tenure_days,
           (sum(count(*)) OVER (PARTITION BY plan_tier ORDER BY tenure_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (churn_flag AND end_date <= DATE '2024-09-30') AS cancelled,
           count(*) - cancelled AS censored
    FROM subscriptions
    WHERE NOT is_trial AND start_date <= DATE '2024-09-30' AND coalesce(end_date >= start_date, true)
    GROUP BY plan_tier, tenure_days
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY plan_tier ORDER BY tenure_days) AS survival FROM ages
