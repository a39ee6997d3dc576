SELECT * RENAME (reason_code AS churn_reason) FROM churn_events
