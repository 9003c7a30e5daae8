-- uses: logged_alerts
WITH saved AS (
    SELECT fingerprint, true AS known, CASE
        WHEN regexp_full_match(last_sent, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast(last_sent AS TIMESTAMPTZ) END AS saved_at
    FROM alert_state
), sends AS (
    SELECT fingerprint, max(emitted_at) AS sent_at FROM logged_alerts WHERE NOT suppressed GROUP BY ALL
)
SELECT fingerprint, greatest(saved_at, sent_at) AS last_sent, CASE
    WHEN known IS NULL THEN 'INSERTED'
    WHEN sent_at > saved_at OR (sent_at IS NOT NULL AND saved_at IS NULL) THEN 'UPDATED'
    ELSE 'KEPT' END AS merge_action
FROM saved FULL JOIN sends USING (fingerprint)
