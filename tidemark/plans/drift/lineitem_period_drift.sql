WITH lines AS (
    SELECT *, l_shipdate >= '1998-01-01' AS later FROM lineitem WHERE l_shipdate IS NOT NULL
), numbers AS (
    SELECT later, feature, x,
        min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM lines UNPIVOT (x FOR feature IN (l_quantity, l_extendedprice, l_discount, l_tax))
    WHERE isfinite(x)
), sides AS (
    SELECT feature, count(*) FILTER (later) AS n_later, count(*) FILTER (NOT later) AS n_earlier,
        abs(avg(x) FILTER (later) - avg(x) FILTER (NOT later)) AS gap,
        stddev_samp(x) FILTER (NOT later) AS s
    FROM numbers GROUP BY feature HAVING gap IS NOT NULL
), bins AS (
    SELECT feature, if(s > 0, gap / s, 0) AS shift,
        len([i FOR i IN range(10) IF lo + i * ((hi - lo) / 10) <= x]) + (hi <= x)::INT AS bin_no,
        coalesce(nullif(count(*) FILTER (later), 0) / any_value(n_later), 1e-10) AS c,
        coalesce(nullif(count(*) FILTER (NOT later), 0) / any_value(n_earlier), 1e-10) AS r
    FROM numbers JOIN sides USING (feature) GROUP BY ALL
), shares AS (
    SELECT feature,
        count(*) FILTER (later) / greatest((SELECT count(*) FROM lines WHERE later), 1) AS c,
        count(*) FILTER (NOT later)
            / greatest(sum(count(*) FILTER (NOT later)) OVER (PARTITION BY feature), 1) AS r
    FROM lines UNPIVOT (category FOR feature IN (l_returnflag, l_linestatus))
    GROUP BY feature, category
), measured AS (
    SELECT feature, shift, sum(c * ln(c / r)) AS psi FROM bins GROUP BY ALL
    UNION ALL
    SELECT feature, coalesce(max(abs(c - r)) FILTER (c > 0 AND r > 0), 0),
        sum((c + 1e-10) * ln((c + 1e-10) / (r + 1e-10)))
    FROM shares GROUP BY feature HAVING sum(c) > 0 AND sum(r) > 0
)
SELECT feature, kind, shift, psi,
    CASE WHEN psi < 0.1 THEN 'LOW' WHEN psi < 0.25 THEN 'MEDIUM' ELSE 'HIGH' END AS psi_severity
FROM (VALUES
    ('l_quantity', 'numeric'), ('l_extendedprice', 'numeric'), ('l_discount', 'numeric'),
    ('l_tax', 'numeric'), ('l_returnflag', 'categorical'), ('l_linestatus', 'categorical')
) features (feature, kind) LEFT JOIN measured USING (feature)
