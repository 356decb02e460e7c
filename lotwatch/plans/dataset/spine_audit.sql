-- uses: visit_summaries, target_summaries
WITH seasons AS (
    SELECT * FROM visit_summaries NATURAL JOIN target_summaries NATURAL JOIN (
        SELECT lot_key, target_rainy_year,
               sum((qa_status IN ('review', 'duplicate'))::INT)::BIGINT AS n_review_or_duplicate_status
        FROM dated_visits GROUP BY 1, 2
    )
), january AS (
    SELECT year, max(COLUMNS('^(oni|nino34|soi|mei)$')) AS 'enso_\0_january'
    FROM enso_indices WHERE month = 1 GROUP BY 1
), outlook AS (
    SELECT forecast_year, list(target_season) AS windows FROM enso_forecasts GROUP BY 1
), weather AS (
    SELECT cod_cg, min(fecha_inicio) AS since, list(DISTINCT zafra) AS labels
    FROM lot_climate WHERE mes BETWEEN 6 AND 10 GROUP BY 1
), harvests AS (
    SELECT lote, list(DISTINCT zafra) AS labels FROM harvest_records GROUP BY 1
), maps AS (
    SELECT nullif(environmental_lot_key, 'nan-nan') AS mapped_lot, list(shape_year) AS years FROM lot_shapes GROUP BY 1
)
SELECT seasons.*, january.* EXCLUDE (year),
       format('{}_{}', target_rainy_year - 1, target_rainy_year) AS climate_zafra_for_target,
       list_has_all(windows, ['AMJ', 'MJJ', 'JJA', 'JAS', 'ASO']) IS TRUE AS has_core_enso_forecast,
       (year(since) < target_rainy_year) IS TRUE AS has_prior_rainy_climate_history,
       list_contains(weather.labels, climate_zafra_for_target) IS TRUE AS has_target_year_rainy_climate,
       lote IS NOT NULL AS has_any_productividad,
       list_contains(harvests.labels, replace(climate_zafra_for_target, '_', '-')) IS TRUE
           AS has_same_label_productividad,
       mapped_lot IS NOT NULL AS has_any_spatial,
       list_contains(maps.years, target_rainy_year) IS TRUE AS has_same_year_spatial
FROM seasons
LEFT JOIN january ON january.year = target_rainy_year
LEFT JOIN outlook ON forecast_year = target_rainy_year
LEFT JOIN weather ON cod_cg = lot_key
LEFT JOIN harvests ON lote = productivity_lot_key
LEFT JOIN maps ON mapped_lot = lot_key
