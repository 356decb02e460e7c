-- uses: history_samples
SELECT lot_key, year AS target_rainy_year, max((reading > 0.5)::INT) AS clean_target, max(reading) AS max_valid_ninfas
FROM history_samples
GROUP BY 1, 2
