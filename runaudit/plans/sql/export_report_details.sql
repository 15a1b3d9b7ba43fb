SELECT source_run_id, source_job_id, verdict, severity, score, suggested_diff,
       (count(position) FILTER (source IS DISTINCT FROM 'llm'))::INT AS evidence_count,
       coalesce(string_agg(metric, ',' ORDER BY metric) FILTER (is_check), '') AS checks,
       coalesce(string_agg(metric, ',' ORDER BY metric) FILTER (is_check AND NOT passed), '') AS failed_checks,
       if(verdict = 'PASS', 'none', 'review_and_rerun') AS recommendation
FROM run_reports LEFT JOIN items USING (source_run_id) GROUP BY ALL
