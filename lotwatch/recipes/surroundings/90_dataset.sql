-- The standard dataset, followed by last year's infestation of the lots around and by the satellite readings.
SELECT *
FROM labelled_dataset
LEFT JOIN neighbor_pressure_features USING (lot_key, target_rainy_year)
LEFT JOIN satellite_features USING (lot_key, target_rainy_year)
