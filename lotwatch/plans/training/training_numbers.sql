-- uses: model_inputs
SELECT record_id, feature, x
FROM model_inputs UNPIVOT INCLUDE NULLS (
    x FOR feature IN (COLUMNS(* EXCLUDE (record_id, zafra, target, ingenio, variedad, grupo_de_suelo)))
)
WHERE zafra BETWEEN 2019 AND 2023
