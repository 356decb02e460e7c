-- The delivered fields that are missing though required, or not written in the form of their type.
WITH fields AS (
    SELECT line_id, upload_id, column_name, raw_value, regexp_replace(raw_value, '^ +| +$', '', 'g') AS bare
    FROM sample_uploads
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, upload_id, comentario))))
)
SELECT line_id, upload_id, column_name, 'missing' AS rule, raw_value
FROM fields
WHERE coalesce(raw_value, '') = '' AND column_name IN (
    'record_id', 'source_file', 'source_sheet', 'source_row', 'lote_candidato_repeticiones', 'dedupe_fingerprint',
    'observation_key', 'cleaning_version', 'ingested_at_utc', 'qa_flag_count', 'qa_status'
)
UNION ALL
SELECT line_id, upload_id, column_name, 'unreadable', raw_value
FROM fields
WHERE raw_value <> '' AND CASE
    WHEN column_name = 'record_id'
        THEN regexp_full_match(raw_value, '[[:xdigit:]]{8}-([[:xdigit:]]{4}-){3}[[:xdigit:]]{12}')
    WHEN column_name IN ('dedupe_fingerprint', 'observation_key') THEN length(raw_value) <= 64
    WHEN column_name IN ('source_row', 'ciclo_corte', 'no_muestreo', 'lote_candidato_repeticiones', 'qa_flag_count')
        THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS INT) IS NOT NULL
    WHEN column_name IN ('longitude', 'latitude', 'area_ha', 'edad_cana_valor', 'ninfas_tallo', 'adultos_tallo')
        THEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(bare AS DOUBLE))
    WHEN column_name = 'fecha' THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND year(try_cast(bare AS DATE)) > 0
    WHEN column_name = 'ingested_at_utc' THEN year(try_cast(bare[:10] AS DATE)) > 0 AND regexp_full_match(
        bare, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
    )
    WHEN column_name LIKE 'flag%'
        THEN lower(bare) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0')
    ELSE true
END IS NOT TRUE
