-- uses: threshold_sweep
SELECT model_name, strategy, zafra, threshold, "precision", recall, f2, alert_rate
FROM (
    SELECT 'fixed' AS strategy, * FROM threshold_sweep WHERE threshold = 0.5
    UNION ALL
    SELECT 'f2', * FROM threshold_sweep
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f2 DESC, "precision" DESC, threshold) = 1
    UNION ALL
    SELECT 'recall_constraint', * FROM threshold_sweep
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY if(recall >= 0.85, ["precision", threshold], NULL) DESC NULLS LAST, threshold
    ) = 1
)
