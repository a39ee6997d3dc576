-- uses: conversion_activity
WITH named AS (
    SELECT * REPLACE (coalesce(referral_source, 'Unknown') AS referral_source) FROM conversion_activity
), reported AS (
    SELECT DISTINCT m::DATE AS month_start, coalesce(referral_source, 'Unknown') AS referral_source
    FROM generate_series(DATE '2023-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) AS months(m)
    LEFT JOIN named ON named.month_start = m AND trial_start_date IS NOT NULL
)
SELECT month_start, referral_source,
       count(trial_start_date) AS trial_starts, count(paid_start_date) AS trial_conversions,
       round((trial_conversions / nullif(trial_starts, 0))::DECIMAL(38, 10), 4)::DOUBLE
           AS trial_to_paid_conversion_rate,
       count(DISTINCT account_id) FILTER (previous_tier IN ('Basic', 'Pro')) AS lower_tier_accounts,
       count(DISTINCT account_id) FILTER (is_upgrade) AS tier_upgrades,
       round((tier_upgrades / nullif(lower_tier_accounts, 0))::DECIMAL(38, 10), 4)::DOUBLE
           AS lower_to_higher_tier_conversion_rate
FROM reported
LEFT JOIN named USING (month_start, referral_source)
GROUP BY month_start, referral_source
