WITH cells AS (
    SELECT record_id, zafra, target, unnest(['ingenio', 'variedad', 'grupo_de_suelo', 'lote']) AS feature,
           coalesce(unnest([ingenio, variedad, grupo_de_suelo, lote]), '__MISSING__') AS level
    FROM training_rows
), history AS (
    SELECT * FROM cells WHERE target IN (0, 1) AND zafra BETWEEN 2019 AND 2023
), priors AS (
    SELECT zafra, (SELECT avg(target) FROM history WHERE history.zafra < periods.zafra) AS prior_rate
    FROM (SELECT DISTINCT zafra FROM training_rows) periods
), rates AS (
    SELECT own.record_id, own.zafra, prior_rate, own.feature, count(earlier.target) AS n_rows,
           (coalesce(sum(earlier.target), 0) + 10 * prior_rate) / (count(earlier.target) + 10) AS rate
    FROM cells own
    JOIN priors USING (zafra)
    LEFT JOIN history earlier
        ON earlier.feature = own.feature AND earlier.level = own.level AND earlier.zafra < own.zafra
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM rates
PIVOT (max(n_rows) AS rows, max(rate) AS rate FOR feature IN ('ingenio', 'variedad', 'grupo_de_suelo', 'lote'))
