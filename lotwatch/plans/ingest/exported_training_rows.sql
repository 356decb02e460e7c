SELECT 'parquet' AS stored_as, * FROM training_rows
UNION ALL BY NAME
SELECT 'csv' AS stored_as, zafra, crop_age_days, no_corte, irrigated, target,
       nullif(COLUMNS(['record_id', 'prediction_date', 'lote', 'ingenio', 'variedad', 'grupo_de_suelo']), ''),
       nullif(COLUMNS(['rain_30d', 'ndvi', 'temp_mean_c', 'humidity_pct', 'leaf_wetness_h', 'wind_kmh',
                       'sensor_height_m', 'treatment_cost']), 'NaN'::DOUBLE)
FROM training_rows
