WITH counted AS (
    SELECT account_id, churn_flag IS TRUE AS flagged,
           (SELECT count(*) FROM churn_events AS e WHERE e.account_id = a.account_id) AS churn_events,
           (SELECT count(*) FROM churn_events AS e WHERE e.account_id = a.account_id AND is_reactivation IS NOT TRUE)
               AS lasting_events,
           (SELECT count(*) FROM subscriptions AS s WHERE s.account_id = a.account_id AND end_date IS NULL)
               AS running_subscriptions
    FROM accounts AS a
)
SELECT account_id, issue, churn_events, lasting_events, running_subscriptions
FROM (
    SELECT *, 'FLAG_WITHOUT_EVENT' AS issue FROM counted WHERE flagged AND churn_events = 0
    UNION ALL
    SELECT *, 'FLAG_WITH_RUNNING_SUBSCRIPTION' FROM counted WHERE flagged AND running_subscriptions > 0
    UNION ALL
    SELECT *, 'EVENT_WITHOUT_FLAG' FROM counted WHERE NOT flagged AND lasting_events > 0 AND running_subscriptions = 0
)
