-- uses: fold_metric_summary
SELECT *, objective IS NOT NULL AND row_number() OVER (
    PARTITION BY metric, stability_penalty ORDER BY objective DESC NULLS LAST, model_name
) = 1 AS is_best
FROM (
    SELECT model_name, metric, unnest([0, 1]) AS stability_penalty,
           unnest([mean_value, mean_value - std_value]) AS objective
    FROM fold_metric_summary
    WHERE metric IN ('average_precision', 'roc_auc', 'f2', 'recall')
)
