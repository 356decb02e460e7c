WITH setups(setup, missing_columns, first_period, last_labelled, last_period) AS (
    VALUES ('standard', 0, 2019, 2025, 2026), ('with_legacy', 0, 2017, 2025, 2026), ('score_log', 3, 2020, 2023, 2023)
), records AS (
    SELECT unnest(['standard', 'with_legacy']) AS setup, record_id, zafra::VARCHAR AS period, target FROM training_rows
    UNION ALL SELECT 'score_log', record_id, zafra, actual_target FROM risk_scores
), marked AS (
    SELECT *, list_contains(generate_series(first_period, last_labelled)::VARCHAR[], period) AS labelled,
           list_contains(generate_series(first_period, last_period)::VARCHAR[], period) AS requested,
           count(*) OVER (PARTITION BY setup, record_id) AS copies
    FROM setups JOIN records USING (setup)
), counts AS (
    SELECT setup, unnest([1, 2, 3, 4, 5, 6]) AS check_no,
           unnest(['missing_columns', 'null_ids', 'repeated_ids', 'missing_targets', 'non_binary_targets',
                   'absent_periods']) AS check_name,
           unnest([max(missing_columns), count(*) - count(record_id), count(DISTINCT record_id) FILTER (copies > 1),
                   count(*) FILTER (labelled AND target IS NULL), count(*) FILTER (labelled AND target NOT IN (0, 1)),
                   max(last_period - first_period + 1) - count(DISTINCT period) FILTER (requested)]) AS n_violations
    FROM marked
    GROUP BY setup
)
SELECT *, n_violations = 0 AS passed,
       (check_no = min(check_no) FILTER (n_violations > 0) OVER (PARTITION BY setup)) IS TRUE AS stops_run
FROM counts
