-- uses: feature_grades
WITH measured AS (
    SELECT batch_id, feature, n_new, n_missing, max_shift, psi,
        ['LOW', 'MEDIUM', 'HIGH'][share_level + 1] AS proportion_severity,
        ['LOW', 'MEDIUM', 'HIGH'][psi_level + 1] AS psi_severity,
        ['LOW', 'MEDIUM', 'HIGH'][chi2_level + 1] AS chi2_severity
    FROM feature_grades WHERE status = 'OK'
)
SELECT batch_id, feature, status, measured.* EXCLUDE (batch_id, feature), severity
FROM feature_grades LEFT JOIN measured USING (batch_id, feature)
WHERE kind = 'categorical'
