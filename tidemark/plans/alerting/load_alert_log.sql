-- uses: logged_alerts
SELECT alert_id, line_id, count(*) OVER (PARTITION BY alert_id) AS copies, alert_level,
    doc ->> '$.message' AS alert_message, emitted_at, suppressed,
    doc ->> '$.suppression_reason' AS suppression_reason, doc ->> '$.payload.batch_id' AS run_name,
    high_severity, medium_severity,
    (doc -> '$.payload.summary.high_severity_features')::VARCHAR[] AS high_severity_features
FROM logged_alerts QUALIFY line_id = min(line_id) OVER (PARTITION BY alert_id)
