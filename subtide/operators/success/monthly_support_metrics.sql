SELECT date_trunc('month', submitted_at)::DATE AS ticket_month, count(*) AS total_tickets,
       count(DISTINCT account_id) AS accounts_with_tickets, count(satisfaction_score) AS tickets_with_satisfaction,
       round(avg(satisfaction_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_satisfaction_score,
       count(*) FILTER (satisfaction_score <= 3) AS low_satisfaction_tickets,
       count(DISTINCT account_id) FILTER (satisfaction_score <= 3) AS accounts_with_low_satisfaction,
       count(*) FILTER (satisfaction_score >= 4) AS high_satisfaction_tickets,
       round(avg(first_response_time_minutes)::DECIMAL(38, 10), 2)::DOUBLE AS avg_first_response_minutes,
       avg(resolution_time_hours) AS avg_resolution_hours,
       count(*) FILTER (escalation_flag) AS escalated_tickets,
       count(DISTINCT account_id) FILTER (escalation_flag) AS accounts_with_escalations,
       count(*) FILTER (priority = 'high') AS high_priority_tickets
FROM support_tickets
GROUP BY ticket_month
