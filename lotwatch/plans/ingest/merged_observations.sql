-- uses: typed_uploads
SELECT record_id,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN bool_or(line_id IS NULL) OVER (PARTITION BY record_id) THEN 'updated'
            ELSE 'inserted' END AS action,
       line_id, environmental_lot_key, fecha, ninfas_tallo, cleaning_version, ingested_at_utc,
       flag_ninfas_posible_error_muestreo, flag_duplicado_exacto
FROM (SELECT * FROM field_samples UNION ALL BY NAME SELECT * FROM typed_uploads)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at_utc DESC, line_id DESC NULLS FIRST) = 1
