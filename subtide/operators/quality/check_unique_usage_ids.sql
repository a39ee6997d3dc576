SELECT usage_id, count(*) AS n_records, count(DISTINCT feature_usage) AS n_versions,
       if(n_versions = 1, 'resent', 'reused') AS kind
FROM feature_usage
GROUP BY usage_id
HAVING count(usage_id) > 1
