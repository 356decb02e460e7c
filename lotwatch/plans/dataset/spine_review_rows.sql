-- uses: visit_summaries, target_summaries
WITH seasons AS (
    SELECT lot_key, target_rainy_year, plague_zafras, n_observations, n_edge_month_observations,
           n_possible_sampling_error, target_plague_gt_050_raw, target_plague_gt_050_clean, target_status
    FROM visit_summaries NATURAL JOIN target_summaries
)
SELECT 'mixed_zafra' AS reason, * FROM seasons WHERE plague_zafras LIKE '%,%'
UNION ALL SELECT 'edge_month', * FROM seasons WHERE n_edge_month_observations > 0
UNION ALL SELECT 'target_delta', * FROM seasons
WHERE coalesce(target_plague_gt_050_raw, 0) <> coalesce(target_plague_gt_050_clean, 0)
