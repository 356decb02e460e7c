-- uses: dated_visits
WITH readings AS (
    SELECT lot_key, target_rainy_year, sum(suspect::INT)::BIGINT AS suspects,
           [n FOR n IN list(ninfas_tallo) IF n IS NOT NULL] AS raw,
           [n FOR n IN list(if(suspect, NULL, ninfas_tallo)) IF n IS NOT NULL] AS valid
    FROM dated_visits
    GROUP BY 1, 2
)
SELECT lot_key, target_rainy_year,
       len(raw) AS n_nymph_observations_raw, len(valid) AS n_valid_nymph_observations,
       len([n FOR n IN raw IF n > 0.5]) AS n_obs_gt_050_raw, len([n FOR n IN valid IF n > 0.5]) AS n_valid_obs_gt_050,
       suspects AS n_possible_sampling_error,
       list_max(raw) AS target_max_ninfas_raw, list_max(valid) AS target_max_valid_ninfas,
       if(raw = [], NULL, sign(n_obs_gt_050_raw))::INT AS target_plague_gt_050_raw,
       if(valid = [], NULL, sign(n_valid_obs_gt_050))::INT AS target_plague_gt_050_clean,
       CASE WHEN valid = [] THEN 'unknown_no_valid_nymph_observation' WHEN n_valid_obs_gt_050 > 0 THEN 'clean_positive'
            WHEN suspects = 0 THEN 'clean_negative'
            ELSE 'clean_negative_with_suspicious_measurement' END AS target_status,
       valid <> [] AS target_trainable
FROM readings
