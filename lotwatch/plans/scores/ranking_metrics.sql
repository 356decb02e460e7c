-- uses: usable_scores
WITH ranked AS (
    SELECT *, mean(y) OVER (PARTITION BY model_name, zafra ORDER BY p DESC) AS precision_here,
           (rank() OVER up + count(*) OVER up) / 2 AS mean_rank
    FROM usable_scores
    WINDOW up AS (PARTITION BY model_name, zafra ORDER BY p)
)
SELECT model_name, zafra, count(*) AS n_rows, sum(y)::BIGINT AS positives, mean(y) AS positive_rate,
       coalesce(mean(precision_here) FILTER (y = 1), 0) AS average_precision,
       (sum(y * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * (n_rows - positives), 0) AS roc_auc,
       mean((p - y) ^ 2) AS brier_score
FROM ranked
GROUP BY 1, 2
