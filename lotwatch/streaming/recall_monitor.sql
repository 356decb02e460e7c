WITH judged AS (
    SELECT model_name, zafra, actual_target AS y,
           if(actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1, predicted_probability >= 0.5, NULL)
               AS alert
    FROM risk_scores
)
SELECT model_name, zafra, count(*) - count(alert) AS ignored_rows,
       count(*) FILTER (alert AND y = 1) AS tp, count(*) FILTER (alert AND y = 0) AS fp,
       count(*) FILTER (NOT alert AND y = 1) AS fn, count(*) FILTER (NOT alert AND y = 0) AS tn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       100 * tp < 85 * (tp + fn) AS below_goal
FROM judged
GROUP BY 1, 2
