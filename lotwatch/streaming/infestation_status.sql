-- uses: season_spine, season_targets
SELECT lot_key, target_rainy_year, n_observations, first_visit, last_visit, n_valid_nymph_observations,
       target_max_valid_ninfas, target_plague_gt_050_clean, first_exceedance
FROM season_spine NATURAL JOIN season_targets NATURAL LEFT JOIN (
    SELECT lot_key, target_rainy_year, min(visit_date) AS first_exceedance
    FROM dated_visits WHERE NOT suspect AND ninfas_tallo > 0.5 GROUP BY 1, 2
)
