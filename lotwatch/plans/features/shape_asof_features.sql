-- uses: season_spine, ranked_maps
SELECT s.lot_key, s.target_rainy_year,
       COLUMNS('^(shape_year|centroid_.*|.*_dissolved|geometry_.*)$') AS 'spatial_\0',
       preference IS NOT NULL AS spatial_has_record
FROM season_spine s LEFT JOIN ranked_maps m ON m.lot_key = s.lot_key AND m.shape_year <= s.target_rainy_year
QUALIFY row_number() OVER (PARTITION BY s.lot_key, s.target_rainy_year ORDER BY preference) = 1
