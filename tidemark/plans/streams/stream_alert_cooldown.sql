-- uses: logged_alerts
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT line_id, fingerprint, emitted_at, epoch_us(emitted_at) AS micros,
        row_number() OVER (PARTITION BY fingerprint ORDER BY line_id) AS turn
    FROM logged_alerts
), walk (fingerprint, turn, suppressed, last_micros) AS (
    SELECT fingerprint, turn, false, micros FROM alerts WHERE turn = 1
    UNION ALL
    SELECT alerts.fingerprint, alerts.turn, micros - last_micros < 1800000000 AS held,
        if(held, last_micros, micros)
    FROM walk JOIN alerts ON alerts.fingerprint = walk.fingerprint AND alerts.turn = walk.turn + 1
)
SELECT line_id, fingerprint, emitted_at, if(suppressed, 'SUPPRESSED', 'SENT') AS outcome,
    if(suppressed, 'cooldown_active_30m', NULL) AS suppression_reason
FROM alerts JOIN walk USING (fingerprint, turn)
