SELECT unnest(generate_series(
           date_trunc('month', min(start_date)),
           date_trunc('month', coalesce(max(end_date), DATE '2024-09-30')),
           INTERVAL 1 MONTH))::DATE AS month_start
FROM subscriptions
