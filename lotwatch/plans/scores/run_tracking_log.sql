-- uses: fold_metric_summary, threshold_choice
SELECT model_name AS run_name, 'fold_' || metric AS metric,
       (dense_rank() OVER (PARTITION BY model_name ORDER BY zafra))::INT AS step, value
FROM fold_metric_values
UNION ALL SELECT model_name, 'mean_' || metric, 0, mean_value FROM fold_metric_summary
UNION ALL SELECT model_name, 'std_' || metric, 0, std_value FROM fold_metric_summary
UNION ALL SELECT DISTINCT model_name, 'n_folds', 0, n_folds FROM fold_metric_summary
UNION ALL SELECT model_name, 'selected_threshold', 0, threshold
FROM threshold_choice WHERE strategy = 'recall_constraint'
