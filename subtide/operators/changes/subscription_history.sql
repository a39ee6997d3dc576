SELECT * EXCLUDE (update_id, changed_at, is_deleted),
       (count(*) FILTER (is_deleted IS NOT TRUE) OVER in_order)::INT AS version,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM (FROM subscriptions UNION ALL BY NAME SELECT DISTINCT ON (update_id) * FROM subscription_updates)
WINDOW in_order AS (PARTITION BY subscription_id ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY is_deleted IS NOT TRUE
