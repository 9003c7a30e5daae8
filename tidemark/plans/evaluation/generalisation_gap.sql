-- uses: split_metrics
WITH listed AS (
    SELECT model_name, split_name, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
        unnest([accuracy, precision_score, recall_score, f1_score]) AS figure
    FROM split_metrics
)
SELECT model_name, metric, train.figure AS train_value, test.figure AS test_value,
    train_value - test_value AS gap, gap >= 0.015 AS overfit
FROM listed train JOIN listed test USING (model_name, metric)
WHERE train.split_name = 'train' AND test.split_name = 'test'
