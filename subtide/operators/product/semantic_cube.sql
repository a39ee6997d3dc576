-- uses: retention_metrics
SELECT concat_ws(',', if(grouping(customer_status) = 0, 'customer_status', NULL),
                 if(grouping(feature_name) = 0, 'feature_name', NULL),
                 if(grouping(is_beta_feature) = 0, 'is_beta_feature', NULL),
                 if(grouping(popularity_category) = 0, 'popularity_category', NULL),
                 if(grouping(stickiness_category) = 0, 'stickiness_category', NULL)) AS grouped_by,
       customer_status, feature_name, is_beta_feature, popularity_category, stickiness_category,
       sum(users_count)::BIGINT AS users_count, sum(total_usage_events)::BIGINT AS total_usage_events,
       sum(total_usage_minutes) AS total_usage_minutes,
       avg(popularity_score) AS popularity_score, avg(stickiness_score) AS stickiness_score,
       avg(penetration_pct) AS penetration_pct, avg(retention_rate) AS retention_rate,
       avg(adoption_gap) AS adoption_gap, avg(usage_intensity_gap) AS usage_intensity_gap
FROM retention_metrics
GROUP BY CUBE (customer_status, feature_name, is_beta_feature, popularity_category, stickiness_category)
HAVING count(*) > 0
