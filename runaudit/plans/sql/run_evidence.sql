SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY place))::INT AS position,
       source, metric, number_value, text_value
FROM (
    SELECT run_id, 1 AS place, 'jobs_api' AS source, 'result_state' AS metric,
           NULL::DOUBLE AS number_value, result AS text_value
    FROM measured
    UNION ALL SELECT run_id, 2, 'jobs_api', 'duration_ms', duration_ms, NULL FROM measured
    UNION ALL SELECT run_id, 3, 'quality_metrics', 'completeness', completeness, NULL FROM measured
    UNION ALL SELECT run_id, 4, 'quality_metrics', 'freshness_days', freshness_days, NULL FROM measured
    UNION ALL SELECT run_id, 5, 'quality_metrics', 'customer_id_nulls', id_nulls, NULL FROM measured
    UNION ALL SELECT run_id, 6, 'quality_metrics', 'customer_id_duplicates', id_duplicates, NULL FROM measured
    UNION ALL SELECT run_id, 7, 'quality_metrics', 'negative_ltv', negatives, NULL FROM measured
    UNION ALL SELECT run_id, 8, 'llm', 'fallback', NULL, left(error, 2000) FROM measured WHERE error IS NOT NULL
    UNION ALL SELECT run_id, 9, 'semantic_policy', 'semantic_policy_violations', 1, finding
              FROM measured WHERE semantic_failed
)
