-- uses: shape_load_check
SELECT shape_year, nullif(COLUMNS('^(mill_.*|.*_lot_key)$'), '') AS '\0',
       nullif(COLUMNS('^(centroid|area|perimeter)_.*'), 'NaN'::DOUBLE) AS '\0', geometry_valid, geometry_empty
FROM lot_shapes
WHERE lot_shapes.environmental_lot_key <> 'nan-nan' AND (SELECT loadable FROM shape_load_check)
