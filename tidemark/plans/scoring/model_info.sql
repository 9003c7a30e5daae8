-- uses: customer_features
WITH inputs AS (
    SELECT input_name, coalesce(min(feature_no), 99) AS feature_no
    FROM model_nodes LEFT JOIN customer_features
        ON if(kind = 'numeric', input_name = feature, starts_with(input_name, feature || '_'))
    WHERE input_name IS NOT NULL GROUP BY input_name
)
SELECT 'boosted_trees' AS model_type, (SELECT count(DISTINCT tree_no) FROM model_nodes) AS n_trees,
    count(*) AS n_features,
    coalesce(list(input_name ORDER BY feature_no, input_name)[:10], []) || if(count(*) > 10, ['...'], []) AS features
FROM inputs
