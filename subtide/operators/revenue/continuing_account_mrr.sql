-- uses: mrr_snapshot
-- Each account's positive revenue per month, without the month in which a term ends.
SELECT account_id, month_start, round(sum(calculated_mrr)::DECIMAL(38, 10), 2)::DOUBLE AS mrr
FROM mrr_snapshot
WHERE NOT is_trial AND NOT is_last_month AND account_id IS NOT NULL
GROUP BY ALL
HAVING mrr > 0
