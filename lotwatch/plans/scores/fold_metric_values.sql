-- uses: ranking_metrics, threshold_metrics
SELECT model_name, zafra, metric, value
FROM (
    SELECT model_name, zafra, COLUMNS(* EXCLUDE (model_name, zafra, tp, fp, fn, tn))::DOUBLE
    FROM ranking_metrics JOIN threshold_metrics USING (model_name, zafra)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (model_name, zafra))))
