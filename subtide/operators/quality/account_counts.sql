WITH counted AS (
    SELECT account_id,
           (SELECT count(*) FROM subscriptions AS s WHERE s.account_id = a.account_id) AS terms,
           (SELECT count(end_date) FROM subscriptions AS s WHERE s.account_id = a.account_id) AS ended,
           (SELECT count(*) FROM churn_events AS e WHERE e.account_id = a.account_id) AS events
    FROM (SELECT account_id FROM accounts UNION SELECT account_id FROM subscriptions
          UNION SELECT account_id FROM churn_events) AS a
    WHERE account_id IS NOT NULL
)
SELECT account_id, unnest(['SUBSCRIPTION_COUNT', 'ENDED_SUBSCRIPTION_COUNT', 'CHURN_EVENT_COUNT']) AS metric,
       unnest([terms, ended, events])::VARCHAR AS value,
       unnest(['Total subscriptions', 'Subscriptions with end_date', 'Churn events']) || ' for account ' || account_id
           AS description
FROM counted
