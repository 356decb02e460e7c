-- uses: spine_audit, spine_review_rows
WITH totals AS (
    SELECT count(*) AS total_rows, count(target_plague_gt_050_clean) AS trainable_rows,
           count(DISTINCT lot_key) AS distinct_lots, count(DISTINCT target_rainy_year) AS distinct_years,
           count(*) FILTER (target_plague_gt_050_raw = 1) AS positive_raw,
           count(*) FILTER (target_plague_gt_050_clean = 1) AS positive_clean,
           positive_raw - positive_clean AS positive_delta
    FROM spine_audit
)
SELECT 'totals' AS section, name, n,
       n / nullif(CASE name WHEN 'positive_raw' THEN (SELECT total_rows FROM totals)
                            WHEN 'positive_clean' THEN (SELECT trainable_rows FROM totals) END, 0) AS rate
FROM totals UNPIVOT (n FOR name IN (COLUMNS(*)))
UNION ALL
SELECT 'target_status', target_status, count(*), NULL FROM spine_audit GROUP BY 2
UNION ALL
SELECT 'review', reason, count(lot_key), NULL
FROM (VALUES ('mixed_zafra'), ('edge_month'), ('target_delta')) reasons(reason)
LEFT JOIN spine_review_rows USING (reason)
GROUP BY 2
UNION ALL
SELECT 'join_coverage', flag, count(*) FILTER (covered), mean(covered::INT)
FROM spine_audit UNPIVOT (covered FOR flag IN (COLUMNS('^has_(core|prior|target|any|same)_')))
GROUP BY 2
