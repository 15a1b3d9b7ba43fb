SELECT source_run_id, source_job_id, q.scenario, report_locale, score, verdict, severity,
       (SELECT hash FROM policies WHERE policy_name = 'current') AS policy_hash
FROM analysis_requests q JOIN scored ON run_id = source_run_id
WHERE status IN ('PENDING', 'RUNNING')
