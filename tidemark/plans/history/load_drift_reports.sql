-- uses: drift_entries
SELECT file_id, kind, feature, reported_at, coalesce(status, 'OK') AS status, severity, drift_detected,
    psi, z_score, ks_statistic, ks_included_in_overall, max_proportion_shift, chi2_statistic,
    n_new_categories, n_missing_categories
FROM drift_entries
