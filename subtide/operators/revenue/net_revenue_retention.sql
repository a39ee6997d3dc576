-- uses: month_spine, continuing_account_mrr
SELECT spine.month_start, industry, count(*) AS base_accounts, count(present.mrr) AS retained_accounts,
       sum(base.mrr) AS base_mrr, coalesce(sum(present.mrr), 0) AS current_mrr,
       current_mrr / base_mrr AS net_retention,
       sum(least(base.mrr, coalesce(present.mrr, 0))) / base_mrr AS gross_retention
FROM month_spine AS spine
JOIN continuing_account_mrr AS base ON base.month_start = spine.month_start - INTERVAL 12 MONTH
LEFT JOIN continuing_account_mrr AS present
    ON present.account_id = base.account_id AND present.month_start = spine.month_start
LEFT JOIN accounts ON accounts.account_id = base.account_id
GROUP BY spine.month_start, industry
