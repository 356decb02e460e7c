-- uses: season_spine, ranked_maps, lot_year_targets
WITH places AS (
    SELECT lot_key, y, centroid_lon AS lon, centroid_lat AS lat
    FROM ranked_maps JOIN (SELECT DISTINCT target_rainy_year AS y FROM season_spine) ON shape_year <= y
    QUALIFY row_number() OVER (PARTITION BY lot_key, y ORDER BY preference) = 1 AND abs(lon) <= 180 AND abs(lat) <= 90
), known AS (
    SELECT p.*, t.clean_target
    FROM places p JOIN lot_year_targets t ON t.lot_key = p.lot_key AND t.target_rainy_year = p.y - 1
)
SELECT s.lot_key, s.target_rainy_year, p.lon IS NOT NULL AS has_place, count(k.clean_target) AS n_neighbors,
       count(*) FILTER (k.clean_target = 1) AS n_infested, mean(k.clean_target) AS infested_share
FROM season_spine s
LEFT JOIN places p ON p.lot_key = s.lot_key AND p.y = s.target_rainy_year
LEFT JOIN known k ON k.y = p.y AND k.lot_key <> p.lot_key AND 2 * 6371 * asin(least(1, sqrt(
    sin(radians(k.lat - p.lat) / 2) ^ 2
        + cos(radians(k.lat)) * cos(radians(p.lat)) * sin(radians(k.lon - p.lon) / 2) ^ 2
))) <= 2
GROUP BY 1, 2, 3
