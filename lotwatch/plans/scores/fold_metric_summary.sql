-- uses: fold_metric_values
SELECT model_name, metric, mean(value) AS mean_value, stddev_pop(value) AS std_value, count(*) AS n_folds
FROM fold_metric_values
WHERE metric NOT IN ('n_rows', 'positives')
GROUP BY 1, 2
