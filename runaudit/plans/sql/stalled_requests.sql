SELECT source_run_id, source_job_id, updated_at,
       if(source_run_id IN (SELECT run_id FROM job_runs), 'unfinished_run', 'unknown_run') AS reason
FROM analysis_requests, constants
WHERE status IN ('PENDING', 'RUNNING') AND updated_at <= as_of - INTERVAL 6 HOUR
  AND source_run_id NOT IN (SELECT run_id FROM runs)
  AND NOT (status = 'RUNNING' AND EXISTS (FROM runs WHERE run_id = analyzer_run_id AND NOT succeeded))
