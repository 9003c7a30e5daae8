-- uses: feature_grades
SELECT batch_id,
    ['OK', 'WARNING', 'CRITICAL'][1 + max(level)] AS overall_status,
    max(n_rows) AS samples_analyzed,
    count(*) AS total_features,
    count(*) FILTER (kind = 'numeric' AND status = 'OK' AND level > 0) AS numeric_drifted,
    count(*) FILTER (kind = 'categorical' AND status = 'OK' AND level > 0) AS categorical_drifted,
    count(*) FILTER (level = 2) AS high_severity,
    count(*) FILTER (level = 1) AS medium_severity,
    count(*) FILTER (level = 0) AS low_severity,
    coalesce(list(feature ORDER BY feature_no) FILTER (level = 2), []) AS high_severity_features,
    coalesce(list(feature ORDER BY feature_no) FILTER (level > 0), []) AS medium_severity_features
FROM feature_grades GROUP BY batch_id
