-- The standard dataset, followed by the farm's columns.
SELECT standard.*, farm_known_lots, farm_infested_lots, farm_infested_share
FROM labelled_dataset AS standard
LEFT JOIN farm_features AS farm
    ON farm.lot_key = standard.lot_key AND farm.target_rainy_year = standard.target_rainy_year
