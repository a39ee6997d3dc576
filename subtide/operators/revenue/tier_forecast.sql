-- uses: mrr_snapshot
WITH RECURSIVE held AS (
    SELECT account_id, datediff('month', DATE '2024-09-01', month_start) AS month,
           max(list_position(['Basic', 'Pro', 'Enterprise'], plan_tier)) AS level
    FROM mrr_snapshot
    WHERE NOT is_trial AND account_id IS NOT NULL AND plan_tier IN ('Basic', 'Pro', 'Enterprise')
    GROUP BY ALL
), followed AS (
    SELECT month, coalesce(level, 0) AS source, lead(source) OVER (PARTITION BY account_id ORDER BY month) AS target
    FROM (SELECT account_id, unnest(generate_series(min(month), 0)) AS month FROM held GROUP BY account_id)
    LEFT JOIN held USING (account_id, month)
), levels AS (
    SELECT unnest([0, 1, 2, 3]) AS source
), rates AS (
    SELECT source, target, sum(count(month)) OVER (PARTITION BY source) AS leaving,
           if(leaving > 0, count(month) / leaving, (source = target)::DOUBLE) AS rate
    FROM (SELECT source, unnest([0, 1, 2, 3]) AS target FROM levels)
    LEFT JOIN followed USING (source, target)
    GROUP BY source, target
), projected AS (
    SELECT 0 AS months_ahead, source, (count(*) FILTER (month = 0))::DOUBLE AS expected_accounts
    FROM levels
    LEFT JOIN followed USING (source)
    GROUP BY source
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_accounts * rate)
    FROM projected
    JOIN rates USING (source)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT months_ahead, ['None', 'Basic', 'Pro', 'Enterprise'][source + 1] AS state, expected_accounts FROM projected
