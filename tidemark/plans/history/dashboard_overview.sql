-- uses: readable_reports
WITH latest AS (
    SELECT *, file_name GLOB 'combined_monitoring_report_*.json' AS is_run,
        if(is_run, doc -> '$.custom_detector', doc) AS result
    FROM readable_reports WHERE is_run OR file_name GLOB 'drift_report_*.json'
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY is_run DESC, reported_at DESC, file_id DESC) = 1
), counters AS (
    SELECT *, coalesce((result ->> '$.summary.numeric_drifted')::BIGINT, 0) AS numeric_drifted,
        coalesce((result ->> '$.summary.categorical_drifted')::BIGINT, 0) AS categorical_drifted
    FROM latest
)
SELECT folder, if(is_run, 'combined', 'standalone') AS source_kind, file_id, reported_at AS checked_at,
    coalesce(result ->> '$.overall_status', 'UNKNOWN') AS overall_status,
    coalesce((result ->> '$.summary.total_features')::BIGINT, 0) AS total_features,
    numeric_drifted + categorical_drifted AS features_with_drift, numeric_drifted, categorical_drifted,
    coalesce((result ->> '$.summary.high_severity')::BIGINT, 0) AS high_severity,
    coalesce((result ->> '$.summary.medium_severity')::BIGINT, 0) AS medium_severity,
    coalesce((doc ->> (if(is_run, '$.run_metadata', '$.summary') || '.samples_analyzed'))::BIGINT, 0)
        AS samples_analyzed,
    coalesce(doc ->> '$.alerting.alert_level', 'NONE') AS alert_level
FROM counters
