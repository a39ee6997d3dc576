-- uses: merge_subscription_updates
WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), date_trunc('month', through), INTERVAL 1 MONTH))
               ::DATE AS month_start
    FROM (SELECT *, coalesce(end_date, max(end_date) OVER (), DATE '2024-09-30') AS through
          FROM merge_subscription_updates)
)
SELECT md5(subscription_id || '-' || month_start) AS mrr_month_key,
       subscription_id, account_id, plan_tier, seats, mrr_amount, start_date, end_date, is_trial, billing_frequency,
       month_start, true AS is_active,
       datediff('month', start_date, month_start) = 0 AS is_first_month,
       (datediff('month', end_date, month_start) = 0) IS TRUE AS is_last_month,
       if(is_trial, 0, if(mrr_amount > 0, mrr_amount, if(seat_price IS NULL, 0, seats::DOUBLE * seat_price)))
           AS calculated_mrr,
       if(is_trial, 'Trial', if(mrr_amount = 0, 'Non-Revenue', 'Revenue')) AS revenue_status
FROM months
LEFT JOIN (VALUES ('Basic', 25), ('Pro', 50), ('Enterprise', 100)) AS list(plan_tier, seat_price) USING (plan_tier)
