WITH volumes AS (
    SELECT account_id, day, count(*) AS volume
    FROM (SELECT DISTINCT account_id, submitted_at::DATE AS day FROM support_tickets)
    JOIN support_tickets USING (account_id)
    WHERE day - submitted_at::DATE BETWEEN 0 AND 90
    GROUP BY ALL
)
SELECT account_id, min(day) AS alert_date, first(volume ORDER BY day) AS tickets_at_alert,
       max(volume) AS peak_tickets, first(day ORDER BY volume DESC, day) AS peak_date
FROM volumes
WHERE volume >= 5
GROUP BY account_id
