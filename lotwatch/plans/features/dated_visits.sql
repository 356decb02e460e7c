-- uses: eligible_observations
-- The eligible observations of all years with their quality flags.
SELECT e.*, e.flag_ninfas_posible_error_muestreo AS suspect,
       s.flag_ninfas_extremo, s.flag_ninfas_outlier, s.flag_fecha_sospechosa,
       s.flag_lote_cero_extra_ambiguo, s.flag_lote_posible_cero_extra
FROM eligible_observations e JOIN field_samples s USING (record_id)
WHERE e.visit_date IS NOT NULL
