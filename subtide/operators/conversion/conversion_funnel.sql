WITH tried AS (
    SELECT *, (SELECT min(start_date) FROM subscriptions AS s WHERE s.account_id = a.account_id AND s.is_trial)
               AS trial_date
    FROM accounts AS a
), paid AS (
    SELECT *, (SELECT min(start_date) FROM subscriptions AS s
               WHERE s.account_id = a.account_id AND NOT s.is_trial AND start_date >= trial_date) AS paid_date
    FROM tried AS a
), climbed AS (
    SELECT *, EXISTS (FROM subscriptions AS s
                      WHERE s.account_id = a.account_id AND NOT s.is_trial AND upgrade_flag AND start_date > paid_date)
               AS has_upgraded
    FROM paid AS a
)
SELECT date_trunc('month', signup_date)::DATE AS signup_month, referral_source, count(*) AS signed_up,
       count(trial_date) AS trialled, count(paid_date) AS converted, count(*) FILTER (has_upgraded) AS upgraded,
       converted / nullif(trialled, 0) AS conversion_rate, avg(paid_date - trial_date) AS avg_days_to_convert
FROM climbed
GROUP BY signup_month, referral_source
