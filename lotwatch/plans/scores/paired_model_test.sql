-- uses: usable_scores
WITH latest AS (
    SELECT usable.*, record_id FROM usable_scores AS usable JOIN risk_scores USING (score_id)
    WHERE record_id IS NOT NULL
    QUALIFY score_id = max(score_id) OVER (PARTITION BY usable.model_name, usable.zafra, record_id)
), common AS (
    SELECT zafra, a.model_name AS model_a, b.model_name AS model_b, record_id, y, a.p AS a, b.p AS b
    FROM latest AS a JOIN latest AS b USING (zafra, record_id, y) WHERE a.model_name < b.model_name
), placements AS (
    SELECT own.zafra, own.model_a, own.model_b, own.record_id, own.y,
           avg((1 + sign((own.a - other.a) * (own.y - other.y))) / 2) AS a,
           avg((1 + sign((own.b - other.b) * (own.y - other.y))) / 2) AS b
    FROM common AS own LEFT JOIN common AS other
        ON own.zafra = other.zafra AND own.model_a = other.model_a AND own.model_b = other.model_b
        AND own.y = 1 - other.y
    GROUP BY ALL
), compared AS (
    SELECT zafra, model_a, model_b, count(*) AS n_records, sum(y)::BIGINT AS positives,
           avg(a) FILTER (y = 1) AS auc_a, avg(b) FILTER (y = 1) AS auc_b,
           sqrt(var_samp(a - b) FILTER (y = 1) / sum(y) + var_samp(a - b) FILTER (y = 0) / sum(1 - y)) AS standard_error
    FROM placements GROUP BY ALL
)
SELECT *,
       CASE WHEN abs(auc_a - auc_b) > 1.96 * standard_error THEN if(auc_a > auc_b, model_a, model_b) END AS better_model
FROM compared
