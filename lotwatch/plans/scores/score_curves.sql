-- uses: usable_scores
WITH points AS (
    SELECT DISTINCT model_name, zafra, p AS score,
           (sum(y) OVER down)::BIGINT AS tp, (sum(1 - y) OVER down)::BIGINT AS fp,
           sum(y) OVER fold AS positives, sum(1 - y) OVER fold AS negatives
    FROM usable_scores
    WINDOW fold AS (PARTITION BY model_name, zafra), down AS (PARTITION BY model_name, zafra ORDER BY p DESC)
)
SELECT model_name, zafra, score, tp, fp, tp / (tp + fp) AS "precision",
       tp / greatest(positives, 1) AS recall, fp / greatest(negatives, 1) AS false_positive_rate
FROM points
