-- uses: source_keys
WITH sampled AS (
    SELECT lot_key FROM source_keys WHERE source = 'field_samples'
), counts AS (
    SELECT source AS table_name, (SELECT count(*) FROM sampled) AS sample_lots, count(*) AS other_lots,
           count(sampled.lot_key) AS exact_matches
    FROM source_keys LEFT JOIN sampled ON sampled.lot_key = source_keys.lot_key
    WHERE source NOT LIKE 'field_samples%'
    GROUP BY 1
)
SELECT *, sample_lots - exact_matches AS sample_only, other_lots - exact_matches AS other_only FROM counts
