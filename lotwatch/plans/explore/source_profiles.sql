WITH cells(table_name, n_columns, date_column, day, key_column, written) AS (
    SELECT 'harvest_records', 12, 'cierre',
           if(regexp_full_match(cierre, '\d{4}-\d\d-\d\d') AND cierre >= '0001', try_cast(cierre AS DATE), NULL),
           'lote', lote
    FROM harvest_records
    UNION ALL SELECT 'vegetation_indices', 5, 'fecha', fecha, 'lote', lote FROM vegetation_indices
    UNION ALL SELECT 'radar_readings', 5, 'fecha', fecha, 'lote', lote FROM radar_readings
    UNION ALL SELECT 'lot_climate', 13, 'fecha_inicio', fecha_inicio, 'cod_cg', cod_cg FROM lot_climate
    UNION ALL SELECT 'enso_indices', 8, NULL, NULL, NULL, NULL FROM enso_indices
)
SELECT table_name, n_columns, count(*) AS n_rows, date_column, min(day) AS date_min, max(day) AS date_max, key_column,
       if(key_column IS NULL, NULL, count(DISTINCT lot)) AS distinct_lots,
       min(length(lot))::INT AS key_len_min, max(length(lot))::INT AS key_len_max
FROM (SELECT *, trim(written, ' ') AS lot FROM cells)
GROUP BY table_name, n_columns, date_column, key_column
