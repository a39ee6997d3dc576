SELECT ended.account_id, subscription_id, churn_event_id, end_date AS subscription_end_date, plan_tier, seats,
       if(churn_event_id IS NULL, 'NO_CHURN_RECORD', 'MATCH') AS data_quality_issue
FROM (FROM subscriptions WHERE end_date IS NOT NULL) AS ended
LEFT JOIN churn_events ON churn_events.account_id = ended.account_id AND churn_date = end_date
