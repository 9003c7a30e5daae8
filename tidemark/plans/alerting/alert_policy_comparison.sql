-- uses: load_run_history
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT folder, overall_status, epoch_us(run_at) AS micros,
        dense_rank() OVER (ORDER BY folder, overall_status, high_severity, medium_severity) AS kind,
        row_number() OVER (
            PARTITION BY folder, overall_status, high_severity, medium_severity ORDER BY run_at
        ) AS turn
    FROM load_run_history
), walk (kind, turn, too_soon, last_micros) AS (
    SELECT kind, turn, false, micros FROM runs WHERE turn = 1
    UNION ALL
    SELECT runs.kind, runs.turn, micros - last_micros < 1800000000 AS held, if(held, last_micros, micros)
    FROM walk JOIN runs ON runs.kind = walk.kind AND runs.turn = walk.turn + 1
), judged AS (
    SELECT *, too_soon AND cooldown_minutes > 0 AS suppressed,
        overall_status = 'CRITICAL' OR (overall_status = 'WARNING' AND alert_policy = 'warning') AS fires
    FROM runs JOIN walk USING (kind, turn),
        (VALUES ('warning'), ('critical')) policies (alert_policy),
        (VALUES (0), (30)) cooldowns (cooldown_minutes)
)
SELECT folder, alert_policy, cooldown_minutes, count(*) AS total_runs,
    count(*) FILTER (fires) AS n_triggered, count(*) FILTER (fires AND NOT suppressed) AS n_sent,
    count(*) FILTER (fires AND suppressed) AS n_suppressed
FROM judged GROUP BY ALL
