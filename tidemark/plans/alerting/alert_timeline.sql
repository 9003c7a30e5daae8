-- uses: run_reports
SELECT file_id, folder, reported_at AS run_at,
    row_number() OVER (PARTITION BY folder ORDER BY reported_at, file_id) AS alert_no,
    coalesce(doc ->> '$.alerting.alert_level', 'NONE') AS alert_level,
    CASE
        WHEN (doc ->> '$.alerting.enabled') = 'false' THEN 'DISABLED'
        WHEN (doc ->> '$.alerting.suppressed') = 'true' THEN 'SUPPRESSED'
        WHEN (doc ->> '$.alerting.webhook_sent') = 'true' THEN 'DELIVERED'
        WHEN (doc ->> '$.alerting.webhook_error') IS NOT NULL THEN 'FAILED'
        ELSE 'CONSOLE_ONLY' END AS delivery,
    (doc ->> '$.alerting.webhook_attempts')::BIGINT AS webhook_attempts,
    doc ->> '$.alerting.webhook_error' AS webhook_error
FROM run_reports WHERE (doc ->> '$.alerting.alert_triggered') = 'true'
