-- uses: split_metrics
SELECT own.* EXCLUDE (split_name),
    own.accuracy - base.accuracy AS accuracy_gain, own.roc_auc - base.roc_auc AS auc_gain
FROM split_metrics own
LEFT JOIN split_metrics base ON base.split_name = own.split_name AND base.model_name = 'boosted'
WHERE own.split_name = 'test'
