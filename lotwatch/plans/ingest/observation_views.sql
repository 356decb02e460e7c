SELECT record_id, environmental_lot_key, fecha, ninfas_tallo, qa_status,
       NOT (flag_ninfas_posible_error_muestreo OR ninfas_tallo IS NULL) AS in_ml_view
FROM field_samples
WHERE flag_duplicado_exacto = false
