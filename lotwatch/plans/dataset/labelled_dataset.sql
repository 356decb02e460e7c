-- uses: season_spine, season_targets, enso_features, climate_history_features, plague_history_features
-- uses: harvest_asof_features, shape_asof_features
SELECT lot_key || '__' || target_rainy_year AS record_id,
       * EXCLUDE (has_suspicious_date, has_ambiguous_lot_zero, has_possible_lot_zero, n_obs_gt_050_raw,
                  n_valid_obs_gt_050, target_trainable, enso_has_core_forecast_windows)
         RENAME (target_plague_gt_050_clean AS target)
FROM season_spine
NATURAL JOIN season_targets
NATURAL JOIN enso_features
NATURAL JOIN climate_history_features
NATURAL JOIN plague_history_features
NATURAL JOIN harvest_asof_features
NATURAL JOIN shape_asof_features
WHERE target_trainable
