-- uses: dated_visits
SELECT lot_key, target_rainy_year, min(COLUMNS(['productivity_lot_key', 'ingenio', 'mill_name'])),
       array_to_string(list_sort(list(DISTINCT plague_zafra)), ', ') AS plague_zafras,
       count(*) AS n_observations,
       sum((visit_month BETWEEN 5 AND 10)::INT)::BIGINT AS n_core_rainy_observations,
       n_observations - n_core_rainy_observations AS n_edge_month_observations,
       min(visit_date) AS first_visit, max(visit_date) AS last_visit,
       sum(flag_ninfas_extremo::INT)::BIGINT AS n_extreme_ninfas,
       sum(flag_ninfas_outlier::INT)::BIGINT AS n_ninfas_outlier,
       max(flag_fecha_sospechosa) AS has_suspicious_date,
       max(flag_lote_cero_extra_ambiguo) AS has_ambiguous_lot_zero,
       max(flag_lote_posible_cero_extra) AS has_possible_lot_zero,
       array_to_string(list_sort(list(DISTINCT target_year_rule)), ', ') AS target_year_rules
FROM dated_visits
GROUP BY 1, 2
