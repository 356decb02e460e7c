-- uses: walk_forward_rows
SELECT fold, array_to_string(range(2019, 2019 + fold), ',') AS train_periods,
       (2019 + fold)::VARCHAR AS validation_period,
       count(*) FILTER (role = 'train') AS train_rows,
       count(*) FILTER (role = 'train' AND target = 1) AS train_positives,
       train_positives / train_rows AS train_positive_rate,
       count(*) - train_rows AS validation_rows, sum(target)::BIGINT - train_positives AS validation_positives,
       validation_positives / validation_rows AS validation_positive_rate,
       train_positives NOT IN (0, train_rows) AS viable_two_class_train,
       validation_positives NOT IN (0, validation_rows) AS viable_two_class_validation
FROM walk_forward_rows
WHERE (SELECT count(DISTINCT record_id) = count(*) FROM training_rows) AND (
    SELECT count(DISTINCT zafra) = 7 AND bool_and((target IN (0, 1)) IS TRUE)
    FROM training_rows WHERE zafra BETWEEN 2019 AND 2025
)
GROUP BY 1
