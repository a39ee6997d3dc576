-- uses: topical_tickets
SELECT reason_code AS churn_reason, topic, count(DISTINCT churn_event_id) AS churn_events,
       count(DISTINCT ticket_id) AS tickets, reason_events,
       count(DISTINCT churn_event_id) / reason_events AS event_share
FROM (SELECT *, count(*) OVER (PARTITION BY reason_code) AS reason_events
      FROM churn_events
      WHERE account_id IS NOT NULL AND churn_date IS NOT NULL)
JOIN topical_tickets USING (account_id)
WHERE churn_date - submitted_at::DATE BETWEEN 0 AND 90
GROUP BY reason_code, topic, reason_events
