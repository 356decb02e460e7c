-- uses: typed_uploads
SELECT record_id, line_id, upload_id, count(*) OVER (PARTITION BY record_id) AS n_lines, environmental_lot_key, fecha,
       ninfas_tallo, ingested_at_utc, flag_ninfas_posible_error_muestreo, flag_duplicado_exacto
FROM typed_uploads
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at_utc DESC, line_id DESC) = 1
