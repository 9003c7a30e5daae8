-- The categorical measures and their levels. The p-value is a series for the incomplete gamma.
-- uses: batch_category_cells
WITH measured AS (
    SELECT batch_id, feature, n_rows,
        count(*) FILTER (proportion IS NULL) AS n_new,
        count(*) FILTER (n = 0) AS n_missing,
        count(proportion) - 1 AS degrees,
        coalesce(max(abs(share - proportion)) FILTER (n > 0), 0) AS max_shift,
        sum((share + 1e-10) * ln((share + 1e-10) / (coalesce(proportion, 0) + 1e-10)))
            FILTER (category IS NOT NULL) AS psi,
        sum(pow(n - proportion * n_rows, 2) / (proportion * n_rows)) AS chi2
    FROM batch_category_cells GROUP BY ALL
), tested AS (
    SELECT *, CASE
        WHEN n_new > 0 OR n_rows = 0 OR degrees < 1 THEN NULL
        WHEN chi2 = 0 THEN 1
        WHEN chi2 > 150 THEN 0
        ELSE greatest(0, 1 - list_sum([
            exp((degrees / 2 + i) * ln(chi2 / 2) - chi2 / 2 - lgamma(degrees / 2 + i + 1))
            FOR i IN range(200)
        ])) END AS p
    FROM measured
)
SELECT *,
    CASE WHEN n_new > 0 OR max_shift >= 0.35 THEN 2 WHEN max_shift >= 0.2 THEN 1 ELSE 0 END
        AS share_level,
    CASE WHEN psi >= 0.25 THEN 2 WHEN psi >= 0.1 THEN 1 ELSE 0 END AS psi_level,
    CASE WHEN max_shift < 0.1 THEN 0 WHEN p < 0.01 THEN 2 WHEN p < 0.05 THEN 1 ELSE 0 END
        AS chi2_level
FROM tested
