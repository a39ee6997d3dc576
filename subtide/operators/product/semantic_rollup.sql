-- uses: retention_metrics
SELECT customer_status, popularity_category, stickiness_category,
       sum(users_count)::BIGINT AS users_count, sum(total_usage_events)::BIGINT AS total_usage_events,
       sum(total_usage_minutes) AS total_usage_minutes,
       avg(popularity_score) AS popularity_score, avg(stickiness_score) AS stickiness_score,
       avg(penetration_pct) AS penetration_pct, avg(retention_rate) AS retention_rate,
       avg(adoption_gap) AS adoption_gap, avg(usage_intensity_gap) AS usage_intensity_gap
FROM retention_metrics
WHERE NOT is_beta_feature
GROUP BY ALL
