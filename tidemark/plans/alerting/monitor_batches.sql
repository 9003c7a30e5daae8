-- uses: drift_report_summary
SELECT batch_id,
    coalesce(nullif(batch_name, ''), strftime(make_timestamp(epoch_us(arrived_at)), '%Y%m%d_%H%M%S'))
        AS run_name,
    samples_analyzed AS samples, high_severity AS high_count, medium_severity AS medium_count,
    overall_status,
    overall_status = 'CRITICAL' OR (overall_status = 'WARNING' AND coalesce(alert_on = 'warning', true))
        AS alert_triggered,
    if(alert_triggered, overall_status, 'NONE') AS alert_level,
    if(
        alert_triggered,
        format(
            'Drift status={} | high={}, medium={} | batch={}',
            overall_status, high_count, medium_count, run_name
        ),
        'No alert triggered for current drift status'
    ) AS alert_message,
    CASE
        WHEN overall_status = 'OK' THEN 'OK - No significant drift detected.'
        WHEN overall_status = 'CRITICAL'
            THEN 'CRITICAL - Drift alert triggered. Immediate action recommended.'
        WHEN alert_triggered THEN 'WARNING - Drift alert triggered. Monitor and investigate.'
        ELSE 'WARNING - Moderate drift detected. Alert policy suppressed notification.' END AS verdict
FROM batch_files JOIN drift_report_summary USING (batch_id)
