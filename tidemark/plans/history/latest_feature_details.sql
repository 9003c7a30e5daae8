-- uses: readable_reports, drift_entries
SELECT folder, kind, feature, file_id, severity, drift_detected, psi, z_score, ks_statistic, ks_p_value,
    max_proportion_shift, chi2_statistic, chi2_p_value,
    if(kind = 'categorical', n_new_categories, NULL) AS n_new_categories
FROM drift_entries
WHERE if(kind = 'numeric', train_mean, max_proportion_shift) IS NOT NULL AND file_id IN (
    SELECT arg_max(file_id, (reported_at, file_id)) FROM readable_reports
    WHERE file_name GLOB 'drift_report_*.json' GROUP BY folder
)
