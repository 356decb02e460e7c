-- uses: field_violations
WITH ids AS (
    SELECT line_id, upload_id, record_id
    FROM sample_uploads
    ANTI JOIN (SELECT line_id FROM field_violations WHERE column_name = 'record_id') USING (line_id)
), positions AS (
    SELECT line_id, upload_id, source_row, [source_file, source_sheet, try_cast(source_row AS INT)::VARCHAR] AS place
    FROM sample_uploads
    ANTI JOIN (SELECT line_id FROM field_violations WHERE column_name LIKE 'source%') USING (line_id)
)
SELECT * FROM field_violations
UNION ALL
SELECT line_id, upload_id, 'record_id', 'duplicate', record_id
FROM (SELECT *, count(*) OVER (PARTITION BY upload_id, lower(record_id)) AS copies FROM ids)
WHERE copies > 1 OR lower(record_id) IN (SELECT record_id FROM field_samples)
UNION ALL
SELECT line_id, upload_id, 'source_row', 'duplicate', source_row
FROM (SELECT *, count(*) OVER (PARTITION BY upload_id, place) AS copies FROM positions)
WHERE copies > 1 OR place IN (SELECT [source_file, source_sheet, source_row::VARCHAR] FROM field_samples)
