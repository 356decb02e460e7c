-- uses: harvest_asof_features, season_targets
SELECT target_rainy_year, column_name, value
FROM (
    SELECT target_rainy_year, COLUMNS('^prod_(variedad|.*_de_.*|codigo_zae|no_corte|estrato)$')::VARCHAR
    FROM harvest_asof_features NATURAL JOIN season_targets
    WHERE target_trainable
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^prod_')))
