-- uses: spine_audit
SELECT target_rainy_year, count(*) AS n_rows, count(DISTINCT lot_key) AS n_lots,
       count(target_plague_gt_050_clean) AS trainable_rows,
       count(*) FILTER (target_plague_gt_050_raw = 1) AS positives_raw,
       count(*) FILTER (target_plague_gt_050_clean = 1) AS positives_clean,
       count(*) FILTER (target_status LIKE 'unknown%') AS unknown_targets,
       count(*) FILTER (target_status LIKE '%suspicious%') AS clean_negative_with_suspicious_measurement,
       sum(n_possible_sampling_error)::BIGINT AS possible_sampling_error_rows,
       sum(n_edge_month_observations)::BIGINT AS edge_month_rows,
       sum(COLUMNS('^has_(core|prior|target|any|same)_.*')::INT)::BIGINT AS '\0',
       positives_raw / n_rows AS positive_rate_raw,
       positives_clean / nullif(trainable_rows, 0) AS positive_rate_clean_trainable,
       positives_raw - positives_clean AS target_delta
FROM spine_audit
GROUP BY 1
