-- uses: season_spine, lot_year_targets
WITH pairs AS (
    SELECT s.lot_key, s.target_rainy_year, s.target_rainy_year - past.target_rainy_year AS age,
           past.clean_target AS infested, past.max_valid_ninfas AS peak
    FROM season_spine s
    LEFT JOIN lot_year_targets past ON past.lot_key = s.lot_key AND past.target_rainy_year < s.target_rainy_year
)
SELECT lot_key, target_rainy_year,
       any_value(if(age = 1, infested, NULL)) AS plague_prev_year,
       sum(if(age <= 3, infested, NULL))::BIGINT AS plague_count_last3,
       count(if(age <= 3, infested, NULL)) AS plague_known_years_last3,
       sum(infested)::BIGINT AS plague_count_all_prior, count(infested) AS plague_known_years_all_prior,
       mean(peak) AS plague_prior_mean_max_valid_ninfas, max(peak) AS plague_prior_max_valid_ninfas
FROM pairs
GROUP BY 1, 2
