-- uses: labelled_dataset, dated_visits
WITH stored AS (
    SELECT lot_key, target_rainy_year, max((ninfas_tallo > 0.5)::INT) AS previous_target
    FROM dated_visits
    SEMI JOIN (SELECT record_id FROM field_samples WHERE ingested_at_utc < TIMESTAMPTZ '2025-07-01 00:00:00+00')
        USING (record_id)
    WHERE NOT suspect
    GROUP BY 1, 2
)
SELECT record_id, lot_key, target_rainy_year, previous_target IS NULL AS is_new, previous_target, target,
       productivity_lot_key, n_observations, COLUMNS('^plague_(prev|count|known|prior)_'),
       hist_rainy_precip_sum_mm_mean, prod_cierre_date, spatial_shape_year
FROM labelled_dataset LEFT JOIN stored USING (lot_key, target_rainy_year)
