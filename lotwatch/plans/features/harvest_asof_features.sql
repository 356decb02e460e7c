-- uses: season_spine
WITH closed_harvests AS (
    SELECT *, try_cast(cierre AS DATE) AS closed FROM harvest_records WHERE regexp_full_match(cierre, '\d{4}-\d\d-\d\d')
), latest AS (
    SELECT s.lot_key, s.target_rainy_year AS y, h.*
    FROM season_spine s
    LEFT JOIN closed_harvests h ON h.lote = s.productivity_lot_key
        AND h.closed BETWEEN DATE '2000-01-01' AND make_date(s.target_rainy_year, 1, 31)
    QUALIFY row_number() OVER (
        PARTITION BY s.lot_key, s.target_rainy_year
        ORDER BY closed DESC, zafra DESC, variedad DESC, grupo_de_suelo DESC, familia_de_suelo DESC,
                 grupo_de_humedad DESC, area DESC, no_corte DESC, codigo_zae DESC, estrato DESC
    ) = 1
)
SELECT lot_key, y AS target_rainy_year, zafra AS prod_source_zafra, closed AS prod_cierre_date,
       closed + 1 AS crop_start_date,
       date_diff('day', crop_start_date, make_date(y, 6, 1))::INT AS crop_age_days_jun_01,
       crop_age_days_jun_01 + 30 AS crop_age_days_jul_01, crop_age_days_jul_01 + 31 AS crop_age_days_aug_01,
       crop_age_days_aug_01 + 31 AS crop_age_days_sep_01, crop_age_days_sep_01 + 30 AS crop_age_days_oct_01,
       COLUMNS('^(variedad|.*_de_.*)$') AS 'prod_\0', area AS prod_area_ha,
       COLUMNS('^(no_corte|codigo_zae|estrato)$') AS 'prod_\0', closed IS NOT NULL AS prod_has_record_by_jan31
FROM latest
