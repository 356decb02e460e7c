SELECT cod_cg AS lot_key, year(fecha_inicio)::INT AS climate_year, count(*) AS hist_rainy_pentads,
       sum(precipitacion_sum) AS annual_rainy_precip_sum_mm, sum(eto_sum) AS annual_rainy_eto_sum_mm,
       mean(temperatura_mean) AS annual_rainy_temp_mean_c, mean(temperatura_max) AS annual_rainy_temp_max_c,
       mean(temperatura_min) AS annual_rainy_temp_min_c, mean(humedad_relativa) AS annual_rainy_relative_humidity_pct,
       sum(radiacion_sum) AS annual_rainy_radiation_sum, max(indice_calor_max) AS annual_rainy_heat_index_max,
       mean(mojadura_mean) AS annual_rainy_leaf_wetness_mean
FROM lot_climate
WHERE mes BETWEEN 6 AND 10 AND cod_cg IS NOT NULL AND fecha_inicio IS NOT NULL
GROUP BY 1, 2
