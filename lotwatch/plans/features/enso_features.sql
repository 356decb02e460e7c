-- uses: season_spine
WITH outlook AS (
    SELECT forecast_year AS target_rainy_year,
           max(if(target_season = 'AMJ', COLUMNS('.*_pct'), NULL)) AS 'enso_amj_\0',
           max(if(target_season = 'MJJ', COLUMNS('.*_pct'), NULL)) AS 'enso_mjj_\0',
           max(if(target_season = 'JJA', COLUMNS('.*_pct'), NULL)) AS 'enso_jja_\0',
           max(if(target_season = 'JAS', COLUMNS('.*_pct'), NULL)) AS 'enso_jas_\0',
           max(if(target_season = 'ASO', COLUMNS('.*_pct'), NULL)) AS 'enso_aso_\0',
           list(target_season) AS windows
    FROM enso_forecasts
    GROUP BY 1
), january AS (
    SELECT year AS target_rainy_year, max(COLUMNS('^(oni|nino34|soi|mei|pdo|amo)$')) AS 'enso_jan_\0'
    FROM enso_indices
    WHERE month = 1
    GROUP BY 1
)
SELECT * EXCLUDE (windows),
       list_has_all(windows, ['AMJ', 'MJJ', 'JJA', 'JAS', 'ASO']) IS TRUE AS enso_has_core_forecast_windows
FROM (SELECT lot_key, target_rainy_year FROM season_spine)
LEFT JOIN outlook USING (target_rainy_year)
LEFT JOIN january USING (target_rainy_year)
