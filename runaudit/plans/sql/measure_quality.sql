SELECT run_id AS source_run_id, 'completeness' AS metric_key, completeness AS metric_value,
       0.99::DOUBLE AS threshold_value, completeness >= 0.99 AS passed
FROM measured
UNION ALL SELECT run_id, 'freshness_days', freshness_days, 1, freshness_days <= 1 FROM measured
UNION ALL SELECT run_id, 'customer_id_nulls', id_nulls, 0, id_nulls = 0 FROM measured
UNION ALL SELECT run_id, 'customer_id_duplicates', id_duplicates, 0, id_duplicates = 0 FROM measured
UNION ALL SELECT run_id, 'negative_ltv', negatives, 0, negatives = 0 FROM measured
UNION ALL SELECT run_id, 'semantic_policy_violations', 1, 0, false FROM measured WHERE semantic_failed
