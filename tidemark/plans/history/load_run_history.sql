-- uses: run_reports
SELECT file_id, folder, doc ->> '$.batch_id' AS run_name, reported_at AS run_at,
    coalesce(doc ->> '$.custom_detector.overall_status', 'UNKNOWN') AS overall_status,
    doc ->> '$.custom_detector.detailed_report' AS detailed_report,
    coalesce((doc ->> '$.custom_detector.summary.high_severity')::BIGINT, 0) AS high_severity,
    coalesce((doc ->> '$.custom_detector.summary.medium_severity')::BIGINT, 0) AS medium_severity,
    coalesce((doc ->> '$.run_metadata.samples_analyzed')::BIGINT, 0) AS samples_analyzed,
    doc ->> '$.run_metadata.alert_policy' AS alert_policy,
    (doc ->> '$.run_metadata.alert_cooldown_minutes')::BIGINT AS alert_cooldown_minutes,
    doc ->> '$.input_metadata.current_data_path' AS current_data_path,
    coalesce((doc ->> '$.alerting.alert_triggered')::BOOLEAN, false) AS alert_triggered,
    coalesce(doc ->> '$.alerting.alert_level', 'NONE') AS alert_level,
    doc ->> '$.alerting.alert_id' AS alert_id
FROM run_reports
