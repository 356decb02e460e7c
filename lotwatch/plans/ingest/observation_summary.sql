-- uses: observation_views
SELECT count(*) AS total_rows, (SELECT count(*) FROM observation_views) AS usable_rows,
       (SELECT count(*) FROM observation_views WHERE in_ml_view) AS ml_rows, min(fecha) AS date_min,
       max(fecha) AS date_max
FROM field_samples
