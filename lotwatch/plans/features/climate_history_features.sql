-- uses: season_spine, climate_annual
SELECT s.lot_key, s.target_rainy_year,
       count(climate_year) AS hist_rainy_year_count, sum(hist_rainy_pentads)::BIGINT AS hist_rainy_pentad_count,
       mean(COLUMNS('annual_(rainy_precip.*)')) AS 'hist_\1_mean',
       min(COLUMNS('annual_(rainy_precip.*)')) AS 'hist_\1_min',
       max(COLUMNS('annual_(rainy_precip.*)')) AS 'hist_\1_max',
       mean(COLUMNS('annual_(rainy_(?:eto|temp|relative|radiation|heat|leaf).*)')) AS 'hist_\1_mean'
FROM season_spine s
LEFT JOIN climate_annual earlier ON earlier.lot_key = s.lot_key AND climate_year < s.target_rainy_year
GROUP BY 1, 2
