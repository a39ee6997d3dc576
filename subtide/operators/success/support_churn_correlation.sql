-- uses: support_metrics_by_account
WITH measures AS (
    SELECT ['total_tickets', 'escalated_tickets', 'avg_satisfaction_score', 'avg_first_response_minutes',
            'avg_resolution_hours'] AS names
), observed AS (
    SELECT (churn_flag IS TRUE)::INT AS churn, unnest((SELECT names FROM measures)) AS measure,
           unnest([coalesce(total_tickets, 0), coalesce(escalated_tickets, 0), avg_satisfaction_score,
                   avg_first_response_minutes, avg_resolution_hours]) AS value
    FROM accounts
    LEFT JOIN support_metrics_by_account USING (account_id)
)
SELECT measure, count(value) AS accounts,
       avg(value) FILTER (churn = 1) AS mean_churned, avg(value) FILTER (churn = 0) AS mean_retained,
       nullif(corr(value, churn), 'NaN'::DOUBLE) AS correlation
FROM (SELECT unnest(names) AS measure FROM measures)
LEFT JOIN observed USING (measure)
GROUP BY measure
