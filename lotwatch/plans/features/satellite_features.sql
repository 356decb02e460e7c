-- uses: season_spine
WITH readings AS (
    SELECT lote, fecha, unnest(['ndvi', 'ndwi']) AS measure, unnest([ndvi, ndwi]) AS value FROM vegetation_indices
    UNION SELECT lote, fecha, unnest(['vv_db', 'vh_db']), unnest([vv_db, vh_db]) FROM radar_readings
), days AS (
    SELECT lote, fecha, measure, avg(value) AS value FROM readings WHERE isfinite(value) GROUP BY ALL
), known AS (
    SELECT *, make_date(target_rainy_year, 1, 31) AS january,
           year(fecha) = target_rainy_year - 1 AND month(fecha) BETWEEN 6 AND 10 AS is_rainy
    FROM season_spine LEFT JOIN days ON lote = productivity_lot_key AND fecha <= make_date(target_rainy_year, 1, 31)
)
SELECT lot_key, target_rainy_year,
       arg_max(value, fecha) FILTER (measure = 'ndvi') AS ndvi_last,
       (min(january - fecha) FILTER (measure = 'ndvi'))::INT AS ndvi_age_days,
       count(*) FILTER (measure = 'ndvi' AND is_rainy) AS ndvi_rainy_days,
       avg(value) FILTER (measure = 'ndvi' AND is_rainy) AS ndvi_rainy_mean,
       arg_max(value, fecha) FILTER (measure = 'ndwi') AS ndwi_last,
       (min(january - fecha) FILTER (measure = 'ndwi'))::INT AS ndwi_age_days,
       count(*) FILTER (measure = 'ndwi' AND is_rainy) AS ndwi_rainy_days,
       avg(value) FILTER (measure = 'ndwi' AND is_rainy) AS ndwi_rainy_mean,
       arg_max(value, fecha) FILTER (measure = 'vv_db') AS vv_db_last,
       (min(january - fecha) FILTER (measure = 'vv_db'))::INT AS vv_db_age_days,
       count(*) FILTER (measure = 'vv_db' AND is_rainy) AS vv_db_rainy_days,
       avg(value) FILTER (measure = 'vv_db' AND is_rainy) AS vv_db_rainy_mean,
       arg_max(value, fecha) FILTER (measure = 'vh_db') AS vh_db_last,
       (min(january - fecha) FILTER (measure = 'vh_db'))::INT AS vh_db_age_days,
       count(*) FILTER (measure = 'vh_db' AND is_rainy) AS vh_db_rainy_days,
       avg(value) FILTER (measure = 'vh_db' AND is_rainy) AS vh_db_rainy_mean
FROM known GROUP BY ALL
