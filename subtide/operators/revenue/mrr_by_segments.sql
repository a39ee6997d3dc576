-- uses: mrr_by_industry, mrr_by_plan
SELECT 'mrr_by_industry' AS source_relation, * FROM mrr_by_industry
UNION ALL BY NAME
SELECT 'mrr_by_plan' AS source_relation, * FROM mrr_by_plan
