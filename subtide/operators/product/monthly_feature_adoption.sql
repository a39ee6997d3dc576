-- uses: account_usage
WITH dated AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS month_start
    FROM account_usage
    WHERE usage_date IS NOT NULL AND feature_name IS NOT NULL
)
SELECT month_start, feature_name, count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT account_id) FILTER (month_start = list_min(months)) AS new_accounts,
       count(DISTINCT account_id) FILTER (list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE))
           AS returning_accounts,
       count(*) AS usage_events, count(*) FILTER (is_beta_feature) AS beta_events,
       coalesce(sum(usage_count), 0)::BIGINT AS interactions, coalesce(sum(error_count), 0)::BIGINT AS errors,
       if(interactions > 0, errors / interactions, NULL) AS error_rate
FROM dated
JOIN (SELECT account_id, feature_name, list(DISTINCT month_start) AS months FROM dated GROUP BY ALL)
    USING (account_id, feature_name)
GROUP BY month_start, feature_name
