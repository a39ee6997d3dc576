-- uses: month_spine, continuing_account_mrr
WITH compared AS (
    SELECT month_start, coalesce(earlier.mrr, 0) AS was, coalesce(present.mrr, 0) AS now,
           month_start = min(month_start) OVER (PARTITION BY account_id) AS is_debut
    FROM continuing_account_mrr AS present
    FULL JOIN (SELECT account_id, last_day(month_start) + 1 AS month_start, mrr FROM continuing_account_mrr) AS earlier
        USING (account_id, month_start)
)
SELECT month_start,
       coalesce(sum(was), 0) AS opening_mrr,
       sum(if(is_debut, now, 0)) AS new_mrr,
       sum(if(was = 0 AND NOT is_debut, now, 0)) AS reactivation_mrr,
       sum(if(was > 0 AND now > was, now - was, 0)) AS expansion_mrr,
       sum(if(now > 0 AND now < was, was - now, 0)) AS contraction_mrr,
       sum(if(now = 0, was, 0)) AS churned_mrr,
       coalesce(sum(now), 0) AS closing_mrr
FROM month_spine
LEFT JOIN compared USING (month_start)
GROUP BY month_start
