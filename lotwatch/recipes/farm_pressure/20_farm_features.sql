-- The farm's other lots in an earlier year. The lot's own outcome is subtracted, so no lot is paired with another.
WITH others AS (
    SELECT season.lot_key,
           season.target_rainy_year,
           coalesce(farm.known_lots, 0) - int(own.clean_target IS NOT NULL) AS farm_known_lots,
           coalesce(farm.infested_lots, 0) - coalesce(own.clean_target, 0) AS farm_infested_lots
    FROM season_spine AS season
    LEFT JOIN lot_year_targets AS own
        ON own.lot_key = season.lot_key AND own.target_rainy_year = season.target_rainy_year - :years_back
    LEFT JOIN farm_years AS farm
        ON farm.farm = substring_index(season.lot_key, '-', 1)
        AND farm.outcome_year = season.target_rainy_year - :years_back
)
SELECT *, try_divide(farm_infested_lots, farm_known_lots) AS farm_infested_share
FROM others
