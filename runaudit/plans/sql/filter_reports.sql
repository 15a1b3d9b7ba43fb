SELECT source_run_id, row_number() OVER (ORDER BY created_at DESC, source_run_id DESC) AS position,
       (position - 1) // 50 + 1 AS page, source_job_id, scenario, verdict, severity, score, created_at
FROM run_reports
WHERE verdict IN ('WARN', 'FAIL') AND severity IN ('MEDIUM', 'HIGH', 'CRITICAL')
  AND scenario IN ('normal', 'semantic_bug', 'unknown')
