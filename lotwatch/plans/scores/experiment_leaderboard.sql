-- uses: ranking_metrics, score_curves
WITH chosen AS (
    -- Without positives nothing reaches the goal, and the lowest candidate is taken.
    SELECT model_name, zafra,
           coalesce(max(["precision", score]) FILTER (recall >= 0.85)[2], least(min(score), 0.01)) AS threshold
    FROM score_curves GROUP BY ALL
), runs AS (
    SELECT 'scores_' || last_period AS experiment, 'baseline__' || model_name AS run_name,
           'scores_' || last_period || '.parquet' AS dataset, model_name,
           count(*) AS n_folds, sum(n_rows)::BIGINT AS n_rows,
           avg(average_precision) AS mean_average_precision, stddev_pop(average_precision) AS std_average_precision,
           avg(roc_auc) AS mean_roc_auc, arg_max(threshold, zafra) AS selected_threshold
    FROM ranking_metrics JOIN chosen USING (model_name, zafra)
    JOIN (SELECT DISTINCT zafra AS last_period FROM ranking_metrics) ON zafra <= last_period
    GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY experiment ORDER BY round(mean_average_precision, 9) DESC, run_name))::INT AS "position"
FROM runs
