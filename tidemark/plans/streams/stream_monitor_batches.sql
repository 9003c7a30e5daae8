-- uses: monitor_batches
SELECT batch_id, samples, high_count, medium_count, overall_status, alert_level
FROM monitor_batches WHERE samples > 0
