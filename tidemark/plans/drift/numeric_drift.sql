-- uses: feature_grades, batch_ks_distances
WITH measured AS (
    SELECT batch_id, feature, new_mean, new_std, mean_shift, z AS z_score, ks_statistic, 0.1 * z AS psi,
        CASE WHEN z >= 2.5 THEN 'HIGH' WHEN z >= 1.5 THEN 'MEDIUM' ELSE 'LOW' END AS z_severity,
        CASE
            WHEN min_value = 0 AND max_value = 1 THEN 'LOW'
            WHEN ks_statistic >= 0.5 THEN 'HIGH' WHEN ks_statistic >= 0.3 THEN 'MEDIUM'
            ELSE 'LOW' END AS ks_severity,
        CASE WHEN 0.1 * z >= 0.25 THEN 'HIGH' WHEN 0.1 * z >= 0.1 THEN 'MEDIUM' ELSE 'LOW' END
            AS psi_severity
    FROM feature_grades JOIN profile_numeric USING (feature)
    LEFT JOIN batch_ks_distances USING (batch_id, feature)
    WHERE status = 'OK'
)
SELECT batch_id, feature, status, measured.* EXCLUDE (batch_id, feature), severity
FROM feature_grades LEFT JOIN measured USING (batch_id, feature)
WHERE kind = 'numeric'
