SELECT m::DATE AS month_start,
       count(DISTINCT account_id) AS accounts_at_start,
       count(*) AS subscriptions_at_start,
       count(DISTINCT account_id) FILTER (plan_tier = 'Enterprise') AS enterprise_at_start,
       count(DISTINCT account_id) FILTER (plan_tier = 'Pro') AS pro_at_start,
       count(DISTINCT account_id) FILTER (plan_tier = 'Basic') AS basic_at_start,
       accounts_at_start - lag(accounts_at_start) OVER (ORDER BY m) AS accounts_change_from_previous_month
FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months(m)
JOIN subscriptions ON start_date <= last_day(m) AND coalesce(end_date, DATE 'infinity') > last_day(m)
WHERE NOT is_trial
GROUP BY m
HAVING accounts_at_start > 0
