-- One row per drift report and feature, numbered in the order of the file.
-- uses: readable_reports
WITH sections AS (
    SELECT *, doc -> ('$.' || kind || '_features') AS section
    FROM readable_reports, (VALUES ('numeric'), ('categorical')) kinds (kind)
    WHERE file_name GLOB 'drift_report_*.json'
), entries AS (
    SELECT file_id, folder, reported_at, kind, unnest(json_keys(section)) AS feature,
        generate_subscripts(json_keys(section), 1) AS entry_no, unnest(section -> '$.*') AS entry
    FROM sections
)
SELECT * EXCLUDE (entry), unnest(from_json(entry, '{
        "status": "VARCHAR", "severity": "VARCHAR", "drift_detected": "BOOLEAN", "psi": "DOUBLE",
        "train_mean": "DOUBLE", "z_score": "DOUBLE", "ks_statistic": "DOUBLE", "ks_p_value": "DOUBLE",
        "ks_included_in_overall": "BOOLEAN", "max_proportion_shift": "DOUBLE",
        "chi2_statistic": "DOUBLE", "chi2_p_value": "DOUBLE"}')),
    coalesce(json_array_length(entry -> '$.new_categories'), 0)::BIGINT AS n_new_categories,
    coalesce(json_array_length(entry -> '$.missing_categories'), 0)::BIGINT AS n_missing_categories
FROM entries
