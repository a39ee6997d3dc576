-- uses: feature_popularity
SELECT coalesce(kept.feature_name, lost.feature_name) AS feature_name,
       coalesce(kept.users_count, 0) AS retained_users, coalesce(lost.users_count, 0) AS churned_users,
       retained_users + churned_users AS total_feature_users,
       coalesce(100 * kept.penetration_rate, 0) AS retained_penetration_pct,
       coalesce(100 * lost.penetration_rate, 0) AS churned_penetration_pct,
       greatest(kept.avg_usage_minutes_per_user, if(churned_users > 0, 0, NULL)) AS retained_avg_usage_minutes,
       greatest(lost.avg_usage_minutes_per_user, if(retained_users > 0, 0, NULL)) AS churned_avg_usage_minutes,
       retained_penetration_pct - churned_penetration_pct AS adoption_gap,
       retained_avg_usage_minutes - churned_avg_usage_minutes AS usage_intensity_gap,
       100 * retained_users / total_feature_users AS retention_rate,
       100 * adoption_gap / greatest(1, max(abs(adoption_gap)) OVER ()) AS adoption_gap_normalized,
       100 * usage_intensity_gap / greatest(1, max(abs(usage_intensity_gap)) OVER ()) AS usage_intensity_gap_normalized
FROM (FROM feature_popularity WHERE customer_status = 'retained') AS kept
FULL JOIN (FROM feature_popularity WHERE customer_status = 'churned') AS lost
    ON kept.feature_name IS NOT DISTINCT FROM lost.feature_name
