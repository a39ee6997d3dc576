-- uses: merge_subscription_updates
SELECT plan_tier, count(*) AS running_subscriptions, coalesce(sum(seats), 0)::BIGINT AS total_seats,
       coalesce(sum(if(mrr_amount > 0, mrr_amount,
                       seats::DOUBLE * MAP {'Basic': 25, 'Pro': 50, 'Enterprise': 100}[plan_tier])), 0) AS mrr
FROM merge_subscription_updates
WHERE NOT is_trial AND end_date IS NULL
GROUP BY plan_tier
