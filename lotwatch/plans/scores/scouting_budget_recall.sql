-- uses: usable_scores
WITH queue AS (
    SELECT model_name, zafra, y, unnest([0.05, 0.1, 0.2, 0.3, 0.5]::DOUBLE[]) AS budget,
           row_number() OVER (PARTITION BY model_name, zafra ORDER BY p DESC) - 1 AS ahead,
           count(*) OVER (PARTITION BY model_name, zafra) AS size,
           mean(y) OVER (PARTITION BY model_name, zafra, p) AS chance
    FROM usable_scores
)
SELECT model_name, zafra, budget, count(*) AS n_rows, sum(y)::BIGINT AS positives,
       sum(chance * least(1, greatest(0, budget * size - ahead))) AS caught,
       caught / nullif(positives, 0) AS recall, caught / (budget * n_rows) AS "precision"
FROM queue
GROUP BY 1, 2, 3
