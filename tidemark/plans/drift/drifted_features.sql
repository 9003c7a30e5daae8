-- uses: feature_grades
SELECT batch_id, feature, kind, status, severity, [
    test FOR test IN [
        if((z >= 1.5)::INT + (z >= 2.5)::INT = level, 'z', NULL),
        if(kind = 'numeric' OR psi_level = level, 'psi', NULL),
        if(share_level = level, 'proportion', NULL),
        if(chi2_level = level, 'chi2', NULL)
    ] IF test IS NOT NULL AND status = 'OK'
] AS decided_by
FROM feature_grades WHERE level > 0
