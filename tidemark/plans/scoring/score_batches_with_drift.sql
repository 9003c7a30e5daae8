-- uses: score_batches, drift_report_summary
SELECT row_id, batch_id, predicted_churn, churn_probability, risk_level, overall_status AS drift_status,
    CASE overall_status
        WHEN 'CRITICAL' THEN chr(9888) || chr(65039) || ' CRITICAL DRIFT: ' || high_severity
            || ' HIGH severity features. Predictions may be unreliable!'
        WHEN 'WARNING' THEN chr(9888) || chr(65039) || ' MODERATE DRIFT: ' || medium_severity
            || ' MEDIUM severity features. Monitor predictions.'
        WHEN 'OK' THEN chr(10003) || ' No significant drift' END AS drift_warning
FROM score_batches LEFT JOIN drift_report_summary USING (batch_id)
