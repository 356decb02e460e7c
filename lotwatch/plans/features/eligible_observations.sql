SELECT record_id, environmental_lot_key AS lot_key, productivity_lot_key,
       zafra AS plague_zafra, regexp_replace(zafra, '/', '_', 'g') AS plague_zafra_norm, ingenio, mill_name,
       fecha AS visit_date, month(fecha)::INT AS visit_month, year(fecha)::INT AS target_rainy_year,
       CASE WHEN month(fecha) <= 4 THEN 'early_jan_apr_review' WHEN month(fecha) <= 10 THEN 'rainy_core_may_oct'
            WHEN month(fecha) <= 12 THEN 'late_nov_dec_review' ELSE 'missing_date' END AS target_year_rule,
       ninfas_tallo, adultos_tallo, qa_status, flag_ninfas_posible_error_muestreo
FROM field_samples
WHERE (environmental_lot_key || productivity_lot_key || zafra) IS NOT NULL AND flag_duplicado_exacto = false
