-- uses: linked_reports, scored_entries
SELECT file_id, kind,
    (row_number() OVER (PARTITION BY file_id, kind ORDER BY drift_score DESC, entry_no))::INT AS rank_no,
    feature, severity, drift_score
FROM linked_reports JOIN scored_entries USING (report_id)
QUALIFY rank_no <= 4
