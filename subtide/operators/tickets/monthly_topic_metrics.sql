-- uses: topical_tickets
SELECT date_trunc('month', submitted_at)::DATE AS ticket_month, topic, count(*) AS tickets,
       count(DISTINCT account_id) AS accounts, count(*) FILTER (escalation_flag) AS escalated_tickets,
       tickets / sum(tickets) OVER (PARTITION BY ticket_month) AS share_of_month,
       avg(satisfaction_score) AS avg_satisfaction_score, avg(resolution_time_hours) AS avg_resolution_hours
FROM topical_tickets
GROUP BY ticket_month, topic
