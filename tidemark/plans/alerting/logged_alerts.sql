-- The log lines that are alerts, with their fingerprints.
WITH parsed AS (
    SELECT line_id, try_cast(line_text AS JSON) AS doc, doc ->> '$.alert_id' AS alert_id,
        doc ->> '$.level' AS alert_level, doc ->> '$.emitted_at' AS stamp
    FROM alert_lines
)
SELECT line_id, doc, alert_id, alert_level, try_cast(stamp AS TIMESTAMPTZ) AS emitted_at,
    coalesce((doc ->> '$.suppressed')::BOOLEAN, false) AS suppressed,
    (doc ->> '$.payload.summary.high_severity')::BIGINT AS high_severity,
    (doc ->> '$.payload.summary.medium_severity')::BIGINT AS medium_severity,
    sha1(concat_ws(
        '|', alert_level, coalesce(doc ->> '$.payload.status', 'UNKNOWN'),
        coalesce(high_severity, 0), coalesce(medium_severity, 0)
    )) AS fingerprint
FROM parsed
WHERE alert_id IS NOT NULL AND alert_level IS NOT NULL AND emitted_at IS NOT NULL
    AND regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
