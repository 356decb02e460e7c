-- The maps of real lots. Of those up to a given year, the one with the lowest preference number counts.
WITH maps AS (
    SELECT environmental_lot_key AS lot_key, shape_year,
           nullif(COLUMNS('^(centroid_.*|.*_dissolved)$'), 'NaN'::DOUBLE) AS '\0', geometry_valid, geometry_empty
    FROM lot_shapes
    WHERE environmental_lot_key <> 'nan-nan' AND shape_year IS NOT NULL
)
SELECT *, row_number() OVER (
    ORDER BY shape_year DESC, centroid_lon DESC, centroid_lat DESC, area_ha_dissolved DESC, perimeter_m_dissolved DESC,
             geometry_valid DESC, geometry_empty DESC
) AS preference
FROM maps
