-- uses: labelled_dataset
WITH numbers AS (
    SELECT if(target_rainy_year BETWEEN 2018 AND 2023, COLUMNS(
        '^(enso|hist|plague_(prev|count|known|prior)|crop_age|prod_area|prod_has|spatial)_.*'
    )::DOUBLE, NULL) AS '\0'
    FROM labelled_dataset
), cells AS (
    SELECT feature, if(isfinite(number), number, NULL) AS x
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(*)))
)
SELECT feature, count(x) AS n_values, mean(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM cells
GROUP BY 1
