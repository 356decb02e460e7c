-- uses: field_violations
WITH sound AS (
    SELECT line_id, upload_id, nullif(COLUMNS(* EXCLUDE (line_id, upload_id, comentario)), '')
    FROM sample_uploads ANTI JOIN field_violations USING (line_id)
), typed AS (
    SELECT * REPLACE (
        lower(record_id) AS record_id, try_cast(source_row AS INT) AS source_row, try_cast(fecha AS DATE) AS fecha,
        longitude::DOUBLE AS longitude, latitude::DOUBLE AS latitude, area_ha::DOUBLE AS area_ha,
        ciclo_corte::INT AS ciclo_corte, no_muestreo::INT AS no_muestreo, edad_cana_valor::DOUBLE AS edad_cana_valor,
        ninfas_tallo::DOUBLE AS ninfas_tallo, adultos_tallo::DOUBLE AS adultos_tallo,
        lote_candidato_repeticiones::INT AS lote_candidato_repeticiones,
        try_cast(trim(ingested_at_utc) AS TIMESTAMPTZ) AS ingested_at_utc, qa_flag_count::INT AS qa_flag_count
    )
    FROM sound
)
SELECT COLUMNS(lambda name: name NOT LIKE 'flag%'),
       (lower(trim(COLUMNS('^flag.*'))) IN ('true', 't', 'yes', 'y', 'on', '1')) IS TRUE AS '\0'
FROM typed
