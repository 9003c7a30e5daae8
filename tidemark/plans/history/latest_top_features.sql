-- uses: dashboard_overview, linked_reports, scored_entries
SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY kind DESC, drift_score DESC, entry_no))::INT AS rank_no,
    source_kind, file_id, kind, feature, severity, drift_score
FROM dashboard_overview LEFT JOIN linked_reports USING (file_id)
JOIN scored_entries ON scored_entries.report_id = if(source_kind = 'combined', linked_reports.report_id, file_id)
QUALIFY rank_no <= 4
