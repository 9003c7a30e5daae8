-- uses: batch_category_tests
SELECT batch_id, feature, n_rows, p IS NOT NULL AS tested,
    if(tested, chi2, NULL) AS chi2_statistic,
    if(tested, degrees, NULL)::INT AS degrees_of_freedom,
    round(p, 4) AS chi2_p_value,
    if(tested, p < 0.05 AND max_shift < 0.1, NULL) AS muted
FROM batch_category_tests WHERE n_rows > 0
