SELECT source_run_id, source_job_id, scenario, report_locale, status, requested_at FROM analysis_requests
UNION ALL
SELECT run_id, job_id, scenario,
       coalesce((SELECT arg_max(locale, (received_at, request_id)) FROM locale_changes
                 WHERE received_at <= listed_at), 'ko'),
       'PENDING', listed_at
FROM runs SEMI JOIN active USING (job_id) ANTI JOIN analysis_requests ON source_run_id = run_id
