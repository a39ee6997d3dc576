-- uses: trial_conversions, tier_upgrades
-- The trials and tier changes of the reported months, one row each.
FROM (
    SELECT * RENAME (conversion_month AS month_start) FROM trial_conversions
    UNION ALL BY NAME
    SELECT * RENAME (upgrade_month AS month_start) FROM tier_upgrades
)
WHERE month_start BETWEEN DATE '2023-01-01' AND DATE '2024-09-01'
