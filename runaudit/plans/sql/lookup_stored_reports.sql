WITH analyzed AS (
    FROM measured WHERE run_id IN (SELECT source_run_id FROM analysis_requests WHERE status IN ('PENDING', 'RUNNING'))
),
metrics(source_run_id, metric_key, metric_value, passed) AS (
    SELECT run_id, 'completeness', completeness, completeness >= 0.99 FROM analyzed
    UNION ALL SELECT run_id, 'freshness_days', freshness_days, freshness_days <= 1 FROM analyzed
    UNION ALL SELECT run_id, 'customer_id_nulls', id_nulls, id_nulls = 0 FROM analyzed
    UNION ALL SELECT run_id, 'customer_id_duplicates', id_duplicates, id_duplicates = 0 FROM analyzed
    UNION ALL SELECT run_id, 'negative_ltv', negatives, negatives = 0 FROM analyzed
    UNION ALL SELECT run_id, 'semantic_policy_violations', 1, false FROM analyzed WHERE semantic_failed
)
SELECT source_run_id, (count(metric_key) OVER (PARTITION BY source_run_id ORDER BY metric_key))::INT AS position,
       CASE WHEN metric_key IS NOT NULL THEN 'new'
            WHEN source_run_id IN (SELECT source_run_id FROM run_reports) THEN 'earlier' ELSE 'not_found' END AS report,
       metric_key, metric_value, passed
FROM (SELECT source_run_id FROM analysis_requests UNION SELECT source_run_id FROM console_requests)
LEFT JOIN metrics USING (source_run_id)
WHERE source_run_id IS NOT NULL
