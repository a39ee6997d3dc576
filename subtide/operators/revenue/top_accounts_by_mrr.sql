-- uses: mrr_snapshot
WITH paying AS (
    SELECT month_start, account_id, round(sum(calculated_mrr)::DECIMAL(38, 10), 2)::DOUBLE AS mrr,
           100 * mrr / sum(mrr) OVER (PARTITION BY month_start) AS share_pct
    FROM mrr_snapshot
    WHERE NOT is_trial AND account_id IS NOT NULL
    GROUP BY month_start, account_id
    HAVING mrr > 0
)
SELECT month_start, (row_number() OVER by_size)::INT AS mrr_rank, account_id, account_name, mrr, share_pct,
       sum(share_pct) OVER by_size AS cumulative_share_pct
FROM paying
LEFT JOIN accounts USING (account_id)
WINDOW by_size AS (PARTITION BY month_start ORDER BY mrr DESC, account_id)
QUALIFY mrr_rank <= 10
