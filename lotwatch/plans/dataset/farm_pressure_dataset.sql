-- uses: labelled_dataset, lot_year_targets
SELECT record_id, season.lot_key, season.target_rainy_year, target, enso_jan_oni, hist_rainy_precip_sum_mm_mean,
       plague_prev_year, prod_cierre_date, spatial_shape_year,
       count(clean_target) AS farm_known_lots,
       count(*) FILTER (clean_target = 1) AS farm_infested_lots,
       avg(clean_target) AS farm_infested_share
FROM labelled_dataset season
LEFT JOIN lot_year_targets other
    ON split_part(other.lot_key, '-', 1) = split_part(season.lot_key, '-', 1)
    AND other.target_rainy_year = season.target_rainy_year - 1 AND other.lot_key <> season.lot_key
GROUP BY ALL
