-- A period begins on each start that no earlier subscription of the account reaches.
WITH paid AS (
    SELECT account_id, start_date, coalesce(end_date, DATE 'infinity') AS reach
    FROM subscriptions
    WHERE NOT is_trial AND account_id IS NOT NULL AND reach > start_date
), beginnings AS (
    SELECT DISTINCT account_id, start_date AS period_start
    FROM paid
    WHERE NOT EXISTS (
        FROM paid AS other
        WHERE other.account_id = paid.account_id AND other.start_date < paid.start_date
          AND other.reach >= paid.start_date)
)
SELECT paid.account_id, (row_number() OVER in_time)::INT AS period_number, period_start,
       nullif(max(reach), DATE 'infinity') AS period_end, count(*) AS subscriptions,
       (period_start - lag(period_end) OVER in_time)::INT AS gap_days
FROM paid
ASOF JOIN beginnings ON beginnings.account_id = paid.account_id AND start_date >= period_start
GROUP BY paid.account_id, period_start
WINDOW in_time AS (PARTITION BY paid.account_id ORDER BY period_start)
