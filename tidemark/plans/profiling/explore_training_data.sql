WITH cells AS (
    SELECT column_name, text, CASE
        WHEN column_name IN ('senior_citizen', 'tenure') THEN 'int'
        WHEN column_name = 'monthly_charges' THEN 'double'
        ELSE 'string' END AS data_type,
        CASE WHEN data_type <> 'string' AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS x,
        if(data_type = 'string', text, (x + 0)::VARCHAR) AS present
    FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM subscribers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, data_type, count(*) AS n_rows, count(*) - count(present) AS n_missing,
    count(DISTINCT present) AS n_distinct,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
FROM cells GROUP BY ALL
