-- uses: source_keys
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY lot_key))::INT AS position, lot_key
FROM source_keys
QUALIFY position <= 20
