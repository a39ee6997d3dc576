SELECT subscription_id, account_id, end_date AS subscription_end_date, churn_event_id, churn_date,
       (churn_date - end_date)::INT AS days_off,
       if(days_off IS NULL, 'NO_CHURN_RECORD', if(days_off = 0, 'MATCH', 'DATE_MISMATCH')) AS data_quality_issue
FROM (FROM subscriptions WHERE end_date IS NOT NULL)
LEFT JOIN (FROM churn_events WHERE churn_date IS NOT NULL) USING (account_id)
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY abs(days_off), churn_date, churn_event_id) = 1
