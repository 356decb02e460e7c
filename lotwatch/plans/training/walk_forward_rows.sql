WITH members AS (
    SELECT fold::INT AS fold, record_id, if(zafra = 2019 + fold, 'validation', 'train') AS role, zafra, target
    FROM training_rows JOIN range(1, 5) folds(fold) ON zafra BETWEEN 2019 AND 2019 + fold
    WHERE target IN (0, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY fold, role) AS n, count(*) OVER (PARTITION BY fold, role, target) AS alike
    FROM members
)
SELECT fold, record_id, role, zafra, target,
       CASE WHEN role = 'train' THEN if(alike = n, 1, n / (2 * alike)) END AS balanced_weight,
       CASE WHEN role = 'train' THEN if(alike = n OR target = 0, 1, (n - alike) / alike) END AS ratio_weight
FROM sized
