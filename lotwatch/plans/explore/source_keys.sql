SELECT DISTINCT source, regexp_replace(written, '^ +| +$', '', 'g') AS lot_key
FROM (
    SELECT 'field_samples' AS source, lote AS written FROM field_samples
    UNION ALL SELECT 'field_samples_combined', rtrim(codigo_finca, ' ') || '-' || ltrim(lote, ' ') FROM field_samples
    UNION ALL SELECT 'harvest_records', lote FROM harvest_records
    UNION ALL SELECT 'vegetation_indices', lote FROM vegetation_indices
    UNION ALL SELECT 'radar_readings', lote FROM radar_readings
    UNION ALL SELECT 'lot_climate', cod_cg FROM lot_climate
)
WHERE written IS NOT NULL
