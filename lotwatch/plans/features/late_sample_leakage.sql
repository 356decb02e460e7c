-- uses: plague_history_features, history_samples
WITH pairs AS (
    SELECT s.lot_key, s.target_rainy_year, s.target_rainy_year - h.year AS age, h.reading,
           epoch_us(h.ingested_at_utc) >= epoch_us(make_timestamp(s.target_rainy_year, 2, 1, 0, 0, 0)) AS late
    FROM plague_history_features s LEFT JOIN history_samples h ON h.lot_key = s.lot_key AND h.year < s.target_rainy_year
), years AS (
    SELECT lot_key, target_rainy_year, age, count(age) AS samples, count(*) FILTER (late) AS late_ones,
           max((reading > 0.5)::INT) FILTER (NOT late) AS infested
    FROM pairs
    GROUP BY 1, 2, 3
), known AS (
    SELECT lot_key, target_rainy_year, sum(samples)::BIGINT AS history_samples, sum(late_ones)::BIGINT AS late_samples,
           max(infested) FILTER (age = 1) AS known_plague_prev_year,
           (sum(infested) FILTER (age <= 3))::BIGINT AS known_plague_count_last3,
           sum(infested)::BIGINT AS known_plague_count_all_prior
    FROM years
    GROUP BY 1, 2
)
SELECT lot_key, target_rainy_year, history_samples, late_samples,
       plague_prev_year, plague_count_last3, plague_count_all_prior,
       known_plague_prev_year, known_plague_count_last3, known_plague_count_all_prior,
       plague_prev_year IS DISTINCT FROM known_plague_prev_year
           OR plague_count_last3 IS DISTINCT FROM known_plague_count_last3
           OR plague_count_all_prior IS DISTINCT FROM known_plague_count_all_prior AS leaks
FROM plague_history_features JOIN known USING (lot_key, target_rainy_year)
