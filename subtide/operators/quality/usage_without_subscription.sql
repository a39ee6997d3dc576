-- uses: stage_feature_usage
WITH owned AS (
    SELECT account_id, usage_date, usage_duration_secs,
           (usage_date BETWEEN start_date AND coalesce(end_date, usage_date)) IS TRUE AS by_own
    FROM stage_feature_usage
    JOIN subscriptions USING (subscription_id)
    WHERE usage_date IS NOT NULL AND account_id IS NOT NULL
),
covered AS (
    SELECT DISTINCT account_id, usage_date, true AS by_any
    FROM (SELECT DISTINCT account_id, usage_date FROM owned)
    JOIN subscriptions USING (account_id)
    WHERE usage_date BETWEEN start_date AND coalesce(end_date, usage_date)
)
SELECT account_id, count(*) AS usage_events, count(*) FILTER (by_any AND NOT by_own) AS misbooked_events,
       count(*) FILTER (by_any IS NULL) AS uncovered_events,
       count(DISTINCT usage_date) FILTER (by_any IS NULL) AS uncovered_days,
       coalesce(sum(usage_duration_secs) FILTER (by_any IS NULL), 0)::BIGINT AS uncovered_secs,
       min(usage_date) FILTER (by_any IS NULL) AS first_uncovered_date,
       max(usage_date) FILTER (by_any IS NULL) AS last_uncovered_date
FROM owned
LEFT JOIN covered USING (account_id, usage_date)
GROUP BY account_id
HAVING NOT bool_and(by_own)
