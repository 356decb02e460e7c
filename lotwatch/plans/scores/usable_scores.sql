SELECT score_id, model_name, zafra, actual_target AS y, predicted_probability AS p
FROM risk_scores
WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
