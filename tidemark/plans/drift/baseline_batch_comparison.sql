-- uses: feature_grades
SELECT own.batch_id, own.feature, own.reference_batch_id, own.kind,
    base.severity AS baseline_severity, own.severity AS batch_severity,
    own.level - base.level AS severity_change,
    own.z AS z_score, own.mean_shift, own.max_shift, own.n_new
FROM feature_grades own
JOIN feature_grades base ON base.batch_id = own.reference_batch_id AND base.feature = own.feature
WHERE own.status = 'OK' AND base.status = 'OK'
