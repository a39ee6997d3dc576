-- uses: monthly_active_accounts, monthly_churned_accounts, monthly_support_metrics
WITH months AS (
    SELECT active.*, churned.* EXCLUDE (month_start), COLUMNS('^avg_'),
           coalesce(COLUMNS('_tickets$|^accounts_with_'), 0),
           100 / nullif(cancelled_subscriptions, 0) AS pct_per_cancelled, nullif(churned_accounts, 0) AS lost
    FROM monthly_active_accounts AS active
    LEFT JOIN monthly_churned_accounts AS churned USING (month_start)
    LEFT JOIN monthly_support_metrics ON ticket_month = active.month_start
)
SELECT month_start, accounts_at_start, subscriptions_at_start, churned_accounts, cancelled_subscriptions,
       enterprise_at_start, pro_at_start, basic_at_start,
       round((churned_accounts / accounts_at_start)::DECIMAL(38, 10), 2)::DOUBLE AS churn_rate,
       round((cancelled_subscriptions / subscriptions_at_start)::DECIMAL(38, 10), 2)::DOUBLE
           AS cancel_rate_subscriptions,
       round((cancelled_enterprise / nullif(enterprise_at_start, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS cancel_rate_enterprise,
       round((cancelled_pro / nullif(pro_at_start, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cancel_rate_pro,
       round((cancelled_basic / nullif(basic_at_start, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cancel_rate_basic,
       round((COLUMNS('^cancelled_(for_.*|basic|enterprise|pro)$') * pct_per_cancelled)::DECIMAL(38, 10), 2)::DOUBLE
           AS "pct_\0",
       total_refunds,
       round((total_refunds / lost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_refund_per_churned_account,
       churned_after_upgrade, churned_after_downgrade,
       round((100 * churned_after_upgrade / lost)::DECIMAL(38, 10), 2)::DOUBLE AS pct_churned_after_upgrade,
       total_tickets, accounts_with_tickets,
       round((100 * accounts_with_tickets / accounts_at_start)::DECIMAL(38, 10), 2)::DOUBLE
           AS pct_accounts_with_tickets,
       avg_satisfaction_score, low_satisfaction_tickets, accounts_with_low_satisfaction, high_satisfaction_tickets,
       round(avg_first_response_minutes::DECIMAL(38, 10), 1)::DOUBLE AS avg_first_response_minutes,
       round(avg_resolution_hours::DECIMAL(38, 10), 1)::DOUBLE AS avg_resolution_hours,
       escalated_tickets, accounts_with_escalations,
       round((100 * accounts_with_low_satisfaction / nullif(accounts_with_tickets, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS pct_tickets_low_satisfaction,
       round((100 * escalated_tickets / nullif(total_tickets, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS pct_tickets_escalated,
       round((100 * nullif(accounts_with_low_satisfaction, 0) / lost)::DECIMAL(38, 10), 2)::DOUBLE
           AS low_satisfaction_to_churn_ratio,
       round((avg(100 * churned_accounts / accounts_at_start) OVER recent)::DECIMAL(38, 10), 2)::DOUBLE
           AS churn_rate_3m_avg,
       round((avg(avg_satisfaction_score) OVER recent)::DECIMAL(38, 10), 2)::DOUBLE AS satisfaction_score_3m_avg
FROM months
WINDOW recent AS (ORDER BY month_start ROWS 2 PRECEDING)
