-- uses: churn_events_by_customer, account_subscription_details, support_risk_flags
SELECT stage_accounts.*, customer_churn_date, latest_churn_reason, total_refund_amount,
       total_subscriptions, upgrade_count, downgrade_count, coalesce(total_tickets, 0) AS total_tickets,
       round(avg_satisfaction_score::DECIMAL(38, 10), 2)::DOUBLE AS avg_satisfaction_score,
       has_low_satisfaction, has_escalations, high_ticket_volume
FROM stage_accounts
JOIN churn_events_by_customer USING (account_id)
JOIN account_subscription_details USING (account_id)
JOIN support_risk_flags USING (account_id)
LEFT JOIN support_metrics_by_account USING (account_id)
