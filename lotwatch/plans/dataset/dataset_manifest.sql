-- uses: labelled_dataset
SELECT 'view_counts' AS section, 'season_spine' AS name, count(*)::DOUBLE AS value FROM season_spine
UNION ALL SELECT 'view_counts', 'enso_features', count(*) FROM enso_features
UNION ALL SELECT 'view_counts', 'climate_history_features', count(*) FROM climate_history_features
UNION ALL SELECT 'view_counts', 'plague_history_features', count(*) FROM plague_history_features
UNION ALL SELECT 'view_counts', 'harvest_asof_features', count(*) FROM harvest_asof_features
UNION ALL SELECT 'view_counts', 'shape_asof_features', count(*) FROM shape_asof_features
UNION ALL SELECT 'summary', 'rows', count(*) FROM labelled_dataset
UNION ALL SELECT 'summary', 'columns', 89
UNION ALL SELECT 'summary', 'feature_columns', 67
UNION ALL SELECT 'summary', 'target_positive', count(*) FROM labelled_dataset WHERE target = 1
UNION ALL SELECT 'summary', 'target_negative', count(*) FROM labelled_dataset WHERE target = 0
UNION ALL SELECT 'summary', 'target_rate', mean(target) FROM labelled_dataset
UNION ALL SELECT 'target_years', target_rainy_year::VARCHAR, count(*) FROM labelled_dataset GROUP BY 2
UNION ALL SELECT 'target_status_counts', target_status, count(*) FROM labelled_dataset GROUP BY 2
