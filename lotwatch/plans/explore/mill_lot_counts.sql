SELECT ingenio, count(*) AS n_rows, list_unique(list(lote))::BIGINT AS distinct_lots,
       list_unique(list(codigo_finca))::BIGINT AS distinct_farms
FROM field_samples
GROUP BY 1
