-- uses: mrr_snapshot, account_usage, support_risk_flags
SELECT account_id,
       (SELECT coalesce(sum(calculated_mrr), 0) FROM mrr_snapshot AS s
        WHERE s.account_id = a.account_id AND month_start = DATE '2024-09-01') AS current_mrr,
       (SELECT max(usage_date) FROM account_usage AS u
        WHERE u.account_id = a.account_id AND usage_date <= DATE '2024-09-30') AS last_usage_date,
       (SELECT count(*) FROM account_usage AS u
        WHERE u.account_id = a.account_id AND usage_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30')
           AS usage_events_30d,
       has_low_satisfaction, has_escalations, high_ticket_volume,
       has_low_satisfaction::INT + has_escalations::INT + high_ticket_volume::INT AS risk_flags,
       (SELECT coalesce(sum(calculated_mrr), 0) FROM mrr_snapshot AS s
        WHERE s.account_id = a.account_id AND month_start = DATE '2024-09-01') * sign(risk_flags) AS mrr_at_risk
FROM accounts AS a
JOIN support_risk_flags USING (account_id)
WHERE churn_flag IS NOT TRUE
