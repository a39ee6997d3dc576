-- uses: month_spine, continuing_account_mrr
WITH months AS (
    SELECT month_start, month_start < max(month_start) OVER () AS has_next
    FROM month_spine
    WHERE month_start <= DATE '2024-09-30'
),
payers AS (
    SELECT paid.account_id, count(*) AS months, count(*) FILTER (has_next) AS months_at_risk,
           count(*) FILTER (has_next AND later.mrr IS NULL) AS lapsed, sum(paid.mrr) AS brought
    FROM continuing_account_mrr AS paid
    JOIN months USING (month_start)
    LEFT JOIN continuing_account_mrr AS later
        ON later.account_id = paid.account_id AND later.month_start = last_day(paid.month_start) + 1
    GROUP BY ALL
),
refunded AS (
    SELECT account_id, sum(refund_amount_usd) AS returned
    FROM churn_events
    SEMI JOIN payers USING (account_id)
    WHERE churn_date <= DATE '2024-09-30'
    GROUP BY ALL
),
totals AS (
    SELECT referral_source, count(*) AS accounts, count(months) AS paying_accounts,
           coalesce(sum(months), 0)::BIGINT AS paid_months, coalesce(sum(lapsed), 0)::BIGINT AS lapses,
           coalesce(sum(brought), 0) AS revenue, coalesce(sum(returned), 0) AS refunds, sum(months_at_risk) AS at_risk
    FROM accounts
    LEFT JOIN payers USING (account_id)
    LEFT JOIN refunded USING (account_id)
    GROUP BY referral_source
)
SELECT * EXCLUDE (at_risk), (revenue - refunds) / nullif(paying_accounts, 0) AS value_to_date,
       revenue / nullif(paid_months, 0) AS avg_mrr, lapses / nullif(at_risk, 0) AS lapse_rate,
       avg_mrr / nullif(lapse_rate, 0) AS lifetime_value
FROM totals
