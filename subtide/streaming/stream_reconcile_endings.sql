-- uses: reconcile_endings
SELECT subscription_id, account_id, subscription_end_date, count(churn_event_id) AS matching_events, data_quality_issue
FROM reconcile_endings
GROUP BY ALL
