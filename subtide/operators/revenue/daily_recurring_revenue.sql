-- uses: day_spine
SELECT date_day, count(subscription_id) AS paid_subscriptions, count(DISTINCT account_id) AS paying_accounts,
       coalesce(sum(if(mrr_amount > 0, mrr_amount,
                       seats::DOUBLE * MAP {'Basic': 25, 'Pro': 50, 'Enterprise': 100}[plan_tier])), 0) AS mrr,
       12 * mrr AS arr
FROM day_spine
LEFT JOIN (FROM subscriptions WHERE NOT is_trial)
    ON start_date <= date_day AND coalesce(end_date, DATE 'infinity') > date_day
GROUP BY date_day
