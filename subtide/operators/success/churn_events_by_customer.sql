-- uses: stage_accounts
SELECT stage_accounts.*, if(customer_churn_flag, churn_date, NULL) AS customer_churn_date,
       churn_date AS last_churn_event_date, reason_code AS latest_churn_reason,
       sum(refund_amount_usd) OVER account AS total_refund_amount,
       preceding_upgrade_flag AS latest_preceding_upgrade_flag,
       preceding_downgrade_flag AS latest_preceding_downgrade_flag,
       is_reactivation AS latest_is_reactivation, count(*) OVER account AS total_churn_events
FROM stage_accounts
JOIN churn_events USING (account_id)
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (account ORDER BY churn_date DESC NULLS LAST, churn_event_id DESC) = 1
