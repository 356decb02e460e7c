-- uses: model_inputs
SELECT zafra, feature, level
FROM model_inputs UNPIVOT (level FOR feature IN (ingenio, variedad, grupo_de_suelo))
WHERE zafra BETWEEN 2019 AND 2023
