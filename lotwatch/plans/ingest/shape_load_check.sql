WITH kept AS (
    SELECT shape_year, nullif(environmental_lot_key, '') AS lot FROM lot_shapes WHERE environmental_lot_key <> 'nan-nan'
), repeated AS (
    SELECT shape_year, lot FROM kept WHERE shape_year IS NOT NULL AND lot IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
), figures AS (
    SELECT (SELECT count(*) FROM lot_shapes) AS source_rows,
           (SELECT count(*) FROM lot_shapes) - count(*) AS dropped_rows,
           count(*) AS kept_rows, count(DISTINCT lot) AS distinct_lots,
           min(shape_year) AS year_min, max(shape_year) AS year_max,
           count(*) FILTER (shape_year IS NULL OR lot IS NULL) AS incomplete_rows,
           (SELECT count(*) FROM repeated) AS repeated_keys
    FROM kept
)
SELECT *, incomplete_rows + repeated_keys = 0 AS loadable FROM figures
