SELECT source_run_id, source_job_id, if(analyzed, 'COMPLETED', status) AS status,
       source_run_id NOT IN (SELECT source_run_id FROM analysis_requests) AS is_new,
       (analyzed OR source_run_id IN (SELECT source_run_id FROM run_reports))::BIGINT AS report_count, analyzed
FROM (SELECT *, status = 'RUNNING' AND source_run_id IN (SELECT run_id FROM runs) AS analyzed FROM ticked_requests)
