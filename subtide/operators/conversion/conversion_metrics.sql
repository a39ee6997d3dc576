-- uses: conversion_activity
WITH labelled AS (
    SELECT 'Overall' AS label, * FROM conversion_activity
    UNION ALL
    SELECT if(count(trial_start_date) OVER (PARTITION BY month_start, referral_source) > 0, referral_source, NULL), *
    FROM conversion_activity
    WHERE referral_source IS NOT NULL
)
SELECT month_start, label AS overall_or_referral_source,
       count(trial_start_date) AS trial_starts, count(paid_start_date) AS trial_conversions,
       round((trial_conversions / nullif(trial_starts, 0))::DECIMAL(38, 10), 4)::DOUBLE
           AS trial_to_paid_conversion_rate,
       count(DISTINCT account_id) FILTER (previous_tier = 'Basic') AS basic_tier_accounts,
       count(DISTINCT account_id) FILTER (previous_tier = 'Pro') AS pro_tier_accounts,
       count(DISTINCT account_id) FILTER (is_upgrade AND previous_tier = 'Basic') AS basic_to_higher_upgrades,
       count(DISTINCT account_id) FILTER (is_upgrade AND previous_tier = 'Pro') AS pro_to_enterprise_upgrades,
       basic_to_higher_upgrades + pro_to_enterprise_upgrades AS total_tier_upgrades,
       round((total_tier_upgrades / nullif(basic_tier_accounts + pro_tier_accounts, 0))::DECIMAL(38, 10), 4)::DOUBLE
           AS lower_to_higher_tier_conversion_rate
FROM labelled
GROUP BY month_start, label
HAVING trial_starts + basic_tier_accounts + pro_tier_accounts > 0
