SELECT run_id, runs.job_id, enabled, policy_version
FROM runs
LEFT JOIN (SELECT states.*, received_at FROM states LEFT JOIN edits USING (job_id, step)) s
    ON s.job_id = runs.job_id AND (step = 0 OR received_at <= end_time)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step DESC) = 1
