WITH numbers AS (
    SELECT record_id, COLUMNS(['rain_30d', 'ndvi', 'temp_mean_c', 'humidity_pct', 'leaf_wetness_h', 'wind_kmh',
                               'sensor_height_m', 'crop_age_days', 'no_corte', 'irrigated'])::DOUBLE
    FROM training_rows
)
SELECT *
FROM (
    SELECT record_id, zafra, target, coalesce(COLUMNS('^(ingenio|variedad|grupo_de_suelo)$'), '__MISSING__') AS '\0'
    FROM training_rows
) JOIN (
    SELECT record_id, CASE WHEN isfinite(COLUMNS(* EXCLUDE record_id)) THEN COLUMNS(* EXCLUDE record_id) END
    FROM numbers
) USING (record_id)
