WITH RECURSIVE linked AS (
    SELECT term.subscription_id, term.account_id, term.start_date, term.is_trial,
           min(renewed.subscription_id) AS predecessor_id
    FROM subscriptions AS term
    LEFT JOIN subscriptions AS renewed
        ON renewed.account_id = term.account_id AND renewed.end_date = term.start_date
       AND renewed.start_date < term.start_date
    GROUP BY ALL
), traced AS (
    SELECT subscription_id, account_id, predecessor_id, subscription_id AS root_id, 0 AS depth,
           start_date AS chain_start_date, is_trial IS TRUE AS began_as_trial
    FROM linked
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT linked.subscription_id, linked.account_id, linked.predecessor_id, root_id, depth + 1,
           chain_start_date, began_as_trial
    FROM linked
    JOIN traced ON traced.subscription_id = linked.predecessor_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size FROM traced
