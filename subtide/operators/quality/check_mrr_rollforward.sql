-- uses: monthly_recurring_revenue, mrr_by_industry, mrr_by_plan
WITH months AS (
    SELECT month_start, coalesce(COLUMNS('^(total|new|churned|paid|industry|plan)_mrr$'), 0)
    FROM monthly_recurring_revenue
    LEFT JOIN (SELECT month_start, sum(mrr) AS industry_mrr FROM mrr_by_industry GROUP BY ALL) USING (month_start)
    LEFT JOIN (SELECT month_start, sum(mrr) AS plan_mrr FROM mrr_by_plan GROUP BY ALL) USING (month_start)
), rolled AS (
    SELECT months.*, coalesce(earlier.total_mrr - earlier.churned_mrr, 0) + months.new_mrr AS expected
    FROM months
    LEFT JOIN months AS earlier ON earlier.month_start = months.month_start - INTERVAL 1 MONTH
)
SELECT month_start, round(total_mrr::DECIMAL(38, 10), 2)::DOUBLE AS total_mrr,
       round(expected::DECIMAL(38, 10), 2)::DOUBLE AS expected_mrr,
       round((rolled.total_mrr - expected)::DECIMAL(38, 10), 2)::DOUBLE AS unexplained_mrr,
       round((industry_mrr - paid_mrr)::DECIMAL(38, 10), 2)::DOUBLE AS industry_gap,
       round((plan_mrr - paid_mrr)::DECIMAL(38, 10), 2)::DOUBLE AS plan_gap,
       if(unexplained_mrr = 0 AND industry_gap = 0 AND plan_gap = 0, 'pass', 'fail') AS status
FROM rolled
