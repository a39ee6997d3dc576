-- uses: support_metrics_by_account
SELECT account_id, (avg_satisfaction_score <= 3) IS TRUE AS has_low_satisfaction,
       (escalated_tickets > 0) IS TRUE AS has_escalations, (tickets_last_90d >= 5) IS TRUE AS high_ticket_volume
FROM accounts
LEFT JOIN support_metrics_by_account USING (account_id)
