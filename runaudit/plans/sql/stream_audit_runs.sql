SELECT run_id AS source_run_id, job_id AS source_job_id, score, verdict, severity
FROM scored SEMI JOIN active USING (job_id)
WHERE run_id IN (SELECT run_id FROM polled_runs WHERE place > poll_cursor)
