-- Every entry of every drift report with its drift score.
-- uses: drift_entries
SELECT file_id AS report_id, kind, feature, severity, entry_no, round(
    10 * CASE upper(coalesce(severity, 'LOW'))
        WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 ELSE 0 END
    + 5 * coalesce(psi, 0)
    + coalesce(if(kind = 'numeric', abs(z_score), 20 * max_proportion_shift), 0), 6
) AS drift_score
FROM drift_entries
