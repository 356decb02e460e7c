-- uses: typed_uploads
WITH matches AS (
    SELECT line_id, 'record' AS key_name, s FROM typed_uploads JOIN field_samples s USING (record_id)
    UNION ALL SELECT line_id, 'position', s
    FROM typed_uploads JOIN field_samples s USING (source_file, source_sheet, source_row)
    UNION ALL SELECT line_id, 'visit', s
    FROM typed_uploads JOIN field_samples s USING (ingenio, codigo_finca, lote, fecha)
    UNION ALL SELECT line_id, 'observation', s FROM typed_uploads JOIN field_samples s USING (observation_key)
    UNION ALL SELECT line_id, 'fingerprint', s FROM typed_uploads JOIN field_samples s USING (dedupe_fingerprint)
    UNION ALL SELECT line_id, 'environmental_lot', s
    FROM typed_uploads JOIN field_samples s USING (environmental_lot_key)
    UNION ALL SELECT line_id, 'productivity_lot', s FROM typed_uploads JOIN field_samples s USING (productivity_lot_key)
), asked AS (
    SELECT line_id, unnest([
        'record', 'position', 'visit', 'observation', 'fingerprint', 'environmental_lot', 'productivity_lot'
    ]) AS key_name
    FROM typed_uploads
)
SELECT line_id, key_name, count(s.record_id) OVER line AS n_matches,
       count(*) FILTER (NOT s.flag_duplicado_exacto) OVER line AS n_usable,
       s.record_id AS latest_record_id, s.fecha AS latest_fecha, s.ninfas_tallo AS latest_ninfas_tallo
FROM asked LEFT JOIN matches USING (line_id, key_name)
WINDOW line AS (PARTITION BY line_id, key_name)
QUALIFY row_number() OVER (line ORDER BY s.ingested_at_utc DESC, s.record_id DESC) = 1
