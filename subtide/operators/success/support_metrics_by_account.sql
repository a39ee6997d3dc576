SELECT account_id, count(*) AS total_tickets,
       min(submitted_at) AS first_ticket_date, max(submitted_at) AS last_ticket_date,
       count(score) AS tickets_with_satisfaction, avg(score) AS avg_satisfaction_score,
       min(score) AS min_satisfaction_score,
       count(*) FILTER (score <= 3) AS low_satisfaction_count,
       count(*) FILTER (score <= 2) AS very_low_satisfaction_count,
       avg(score) FILTER (submitted_at >= DATE '2024-09-30' - 30) AS satisfaction_last_30d,
       avg(score) FILTER (submitted_at >= DATE '2024-09-30' - 90) AS satisfaction_last_90d,
       avg(minutes) AS avg_first_response_minutes, max(minutes) AS max_first_response_minutes,
       avg(hours) AS avg_resolution_hours, max(hours) AS max_resolution_hours,
       count(*) FILTER (escalation_flag) AS escalated_tickets,
       count(*) FILTER (priority = 'high') AS high_priority_tickets,
       count(*) FILTER (submitted_at >= DATE '2024-09-30' - 30) AS tickets_last_30d,
       count(*) FILTER (submitted_at >= DATE '2024-09-30' - 90) AS tickets_last_90d
FROM (SELECT *, satisfaction_score AS score, first_response_time_minutes AS minutes, resolution_time_hours AS hours
      FROM support_tickets)
GROUP BY account_id
