-- uses: topical_tickets, mrr_snapshot
WITH dated AS (
    SELECT topic, submitted_at::DATE AS day, account_id FROM topical_tickets WHERE submitted_at IS NOT NULL
),
daily AS (SELECT topic, day, count(*) AS tickets FROM dated GROUP BY ALL),
bursts AS (
    SELECT today.topic, today.day, today.tickets, median(coalesce(earlier.tickets, 0)::DOUBLE) AS baseline
    FROM (SELECT *, day - unnest(generate_series(1, 28))::INT AS earlier_day FROM daily) AS today
    LEFT JOIN daily AS earlier ON earlier.topic = today.topic AND earlier.day = earlier_day
    WHERE today.day >= (SELECT min(day) FROM dated) + 28
    GROUP BY today.topic, today.day, today.tickets
    HAVING today.tickets >= 5 AND today.tickets >= 4 * baseline
),
runs AS (
    SELECT topic, min(day) AS start_date, max(day) AS end_date, sum(tickets)::BIGINT AS tickets,
           sum(tickets - baseline) AS excess_tickets
    FROM (SELECT *, day - row_number() OVER (PARTITION BY topic ORDER BY day)::INT AS run FROM bursts)
    GROUP BY topic, run
),
touched AS (
    SELECT DISTINCT runs.topic, start_date, account_id, date_trunc('month', start_date)::DATE AS month_start
    FROM runs
    JOIN dated ON dated.topic = runs.topic AND day BETWEEN start_date AND end_date
)
SELECT topic, start_date, end_date, tickets, excess_tickets, count(DISTINCT account_id) AS accounts,
       coalesce(sum(calculated_mrr), 0) AS affected_mrr
FROM runs
JOIN touched USING (topic, start_date)
LEFT JOIN (SELECT account_id, month_start, calculated_mrr FROM mrr_snapshot) USING (account_id, month_start)
GROUP BY ALL
