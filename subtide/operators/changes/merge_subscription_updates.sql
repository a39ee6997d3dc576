SELECT * FROM subscriptions ANTI JOIN subscription_updates USING (subscription_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, is_deleted)
FROM subscription_updates
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT is_deleted
