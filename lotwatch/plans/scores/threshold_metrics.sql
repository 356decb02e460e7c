-- uses: usable_scores
SELECT model_name, zafra, 0.5::DOUBLE AS threshold,
       count(*) FILTER (p >= 0.5 AND y = 1) AS tp, count(*) FILTER (p >= 0.5 AND y = 0) AS fp,
       count(*) FILTER (p < 0.5 AND y = 1) AS fn, count(*) FILTER (p < 0.5 AND y = 0) AS tn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fn + fp, 1) AS f1, 5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
       (tp + tn) / count(*) AS accuracy, (tp + fp) / count(*) AS alert_rate
FROM usable_scores
GROUP BY 1, 2
