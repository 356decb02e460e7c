SELECT environmental_lot_key AS lot_key, year(fecha)::INT AS year, ingested_at_utc,
       if(flag_ninfas_posible_error_muestreo, NULL, ninfas_tallo) AS reading
FROM field_samples
WHERE (environmental_lot_key || zafra) IS NOT NULL AND month(fecha) BETWEEN 5 AND 10 AND flag_duplicado_exacto = false
