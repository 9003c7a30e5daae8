-- uses: monitor_batches
WITH RECURSIVE raised AS MATERIALIZED (
    SELECT *, concat_ws('|', alert_level, alert_level, high_count, medium_count) AS kind,
        sha1(kind) AS fingerprint, epoch_us(arrived_at) AS micros,
        coalesce(alerts_enabled, true) AS enabled,
        enabled AND coalesce(cooldown_minutes, 0) > 0 AS cools,
        row_number() OVER (PARTITION BY kind ORDER BY arrived_at, batch_id) AS turn
    FROM monitor_batches JOIN batch_files USING (batch_id) WHERE alert_triggered
), walk (fingerprint, turn, suppressed, last_micros) AS (
    SELECT DISTINCT fingerprint, 0::BIGINT, false, CASE
        WHEN regexp_full_match(last_sent, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN epoch_us(try_cast(last_sent AS TIMESTAMPTZ)) END
    FROM raised LEFT JOIN alert_state USING (fingerprint)
    UNION ALL
    SELECT raised.fingerprint, raised.turn,
        coalesce(cools AND micros - last_micros < cooldown_minutes * 60000000::BIGINT, false) AS held,
        if(cools AND NOT held, micros, last_micros)
    FROM walk JOIN raised ON raised.fingerprint = walk.fingerprint AND raised.turn = walk.turn + 1
), decided AS (
    SELECT *, replace(strftime(make_timestamp(micros), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS emitted_at
    FROM raised JOIN walk USING (fingerprint, turn)
)
SELECT batch_id,
    'ALERT-' || alert_level[1] || '-' || sha1(concat_ws('|', alert_level, run_name, emitted_at))[:10]
        AS alert_id,
    alert_level, emitted_at, fingerprint,
    CASE WHEN NOT enabled THEN 'DISABLED' WHEN suppressed THEN 'SUPPRESSED' ELSE 'SENT' END AS outcome,
    if(suppressed, 'cooldown_active_' || cooldown_minutes || 'm', NULL) AS suppression_reason,
    outcome = 'SENT' AND coalesce(webhook_url, '') <> '' AS to_webhook
FROM decided
