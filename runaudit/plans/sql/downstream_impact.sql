SELECT upstream AS failing_job_id, downstream AS affected_job_id, hops, downstream IN (FROM active) AS affected_is_active
FROM chains
WHERE upstream IN (
    SELECT source_job_id FROM run_reports GROUP BY ALL HAVING arg_max(verdict, (created_at, source_run_id)) = 'FAIL'
)
