-- uses: account_feature_usage
WITH used AS (
    SELECT account_id, customer_status, feature_name AS name, count(DISTINCT account_id) OVER () AS total,
           count(*) OVER (PARTITION BY feature_name) / total AS share
    FROM account_feature_usage
    WHERE feature_name IS NOT NULL
), pairs AS (
    SELECT account_id, a.customer_status, a.total, a.name AS feature_1, b.name AS feature_2,
           NULL::VARCHAR AS feature_3, a.share * b.share AS by_chance
    FROM used AS a
    JOIN used AS b USING (account_id)
    WHERE a.name < b.name
), triples AS (
    SELECT pairs.* REPLACE (name AS feature_3, by_chance * share AS by_chance)
    FROM pairs
    JOIN used USING (account_id)
    WHERE feature_2 < name
)
SELECT feature_1, feature_2, feature_3, count(*) AS accounts,
       count(*) FILTER (customer_status = 'retained') AS retained_accounts,
       100 * retained_accounts / count(*) AS retention_rate, count(*) / total / by_chance AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY feature_1, feature_2, feature_3, total, by_chance
HAVING 10 * count(*) >= total
