-- uses: feature_grades
SELECT batch_id, feature, kind, status, severity,
    CASE WHEN status = 'OK' THEN level > 0 END AS drift_detected,
    ['OK', 'WARNING', 'CRITICAL'][1 + max(level) OVER (PARTITION BY batch_id)] AS overall_status
FROM feature_grades
