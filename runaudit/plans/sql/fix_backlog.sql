SELECT source_path, row_number() OVER (ORDER BY flagged_runs DESC, source_path) AS position, * EXCLUDE (source_path)
FROM (
    SELECT source_path, count(*) AS runs, count(*) FILTER (model_verdict = 'FAIL') AS flagged_runs,
           count(DISTINCT job_id) FILTER (model_verdict = 'FAIL') AS flagged_jobs,
           arg_max(run_id, (end_time, run_id)) FILTER (model_verdict = 'FAIL') AS last_run_id,
           arg_max(finding, (end_time, run_id)) FILTER (model_verdict = 'FAIL') AS last_finding
    FROM (SELECT DISTINCT run_id, source_path FROM run_sources) JOIN runs USING (run_id) LEFT JOIN reviews USING (run_id)
    WHERE succeeded GROUP BY source_path HAVING flagged_runs > 0
)
