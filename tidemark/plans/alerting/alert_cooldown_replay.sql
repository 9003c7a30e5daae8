-- uses: logged_alerts
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT line_id, fingerprint, emitted_at, epoch_us(emitted_at) AS micros,
        row_number() OVER (PARTITION BY fingerprint ORDER BY emitted_at, line_id) AS turn
    FROM logged_alerts
), walk (fingerprint, turn, suppressed, last_micros, last_line) AS (
    SELECT fingerprint, turn, false, micros, line_id FROM alerts WHERE turn = 1
    UNION ALL
    SELECT alerts.fingerprint, alerts.turn, micros - last_micros < 1800000000 AS held,
        if(held, last_micros, micros), if(held, last_line, line_id)
    FROM walk JOIN alerts ON alerts.fingerprint = walk.fingerprint AND alerts.turn = walk.turn + 1
)
SELECT line_id, fingerprint, emitted_at, suppressed AS would_suppress,
    if(suppressed, last_line, NULL) AS blocked_by
FROM alerts JOIN walk USING (fingerprint, turn)
