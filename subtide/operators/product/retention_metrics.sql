-- uses: feature_popularity, feature_stickiness
WITH scored AS (
    SELECT *,
           (penetration_rate + usage_intensity_score + duration_engagement_score + frequency_consistency_score) / 4
               AS popular,
           0.4 * adoption_gap_normalized + 0.3 * usage_intensity_gap_normalized + 0.3 * retention_rate AS sticky
    FROM feature_popularity
    JOIN feature_stickiness USING (feature_name)
)
SELECT md5(customer_status || '-' || feature_name) AS retention_metrics_key,
       customer_status, feature_name, is_beta_feature, users_count,
       round((100 * penetration_rate)::DECIMAL(38, 10), 2)::DOUBLE AS penetration_pct, total_usage_events,
       round((total_usage_duration_secs / 60)::DECIMAL(38, 10), 2)::DOUBLE AS total_usage_minutes,
       round(avg_months_with_usage::DECIMAL(38, 10), 2)::DOUBLE AS avg_months_with_usage,
       round(penetration_rate::DECIMAL(38, 10), 4)::DOUBLE AS penetration_score,
       round(COLUMNS('.*_score$')::DECIMAL(38, 10), 4)::DOUBLE AS "\0",
       round(popular::DECIMAL(38, 10), 4)::DOUBLE AS popularity_score,
       if(popular >= 0.75, 'highly_popular', if(popular >= 0.5, 'moderately_popular',
           if(popular >= 0.25, 'somewhat_popular', 'low_popularity'))) AS popularity_category,
       round(COLUMNS('.*_gap$|retention_rate')::DECIMAL(38, 10), 2)::DOUBLE AS "\0",
       round(sticky::DECIMAL(38, 10), 2)::DOUBLE AS stickiness_score,
       if(sticky >= 75, 'highly_sticky', if(sticky >= 50, 'moderately_sticky',
           if(sticky >= 25, 'somewhat_sticky', 'low_stickiness'))) AS stickiness_category
FROM scored
