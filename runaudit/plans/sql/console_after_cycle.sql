WITH analyzed AS (
    SELECT source_run_id, source_job_id, as_of AS created_at
    FROM ticked_requests SEMI JOIN runs ON run_id = source_run_id, constants WHERE status = 'RUNNING'
),
queue AS (
    SELECT source_job_id AS job_id, count(*) FILTER (status = 'RUNNING') AS running,
           count(*) FILTER (status = 'FAILED') AS failed
    FROM ticked_requests ANTI JOIN analyzed USING (source_run_id) GROUP BY ALL
),
written AS (
    SELECT source_job_id AS job_id, count(*) AS reports, max({'t': created_at, 'id': source_run_id}) AS newest
    FROM (FROM analyzed UNION ALL
          SELECT source_run_id, source_job_id, created_at FROM run_reports ANTI JOIN analyzed USING (source_run_id))
    GROUP BY ALL
)
SELECT job_id, coalesce(furthest.id, last_run_id, if(job_id IN (FROM active), 0, NULL)) AS last_run_id,
       if(job_id IN (FROM active), as_of, last_checked_at) AS last_checked_at,
       coalesce(running, 0) AS open_requests, coalesce(failed, 0) AS failed_requests, coalesce(reports, 0) AS reports,
       newest.id AS newest_run_id, newest.t AS newest_report_at
FROM watched_jobs LEFT JOIN watcher_state USING (job_id) LEFT JOIN queue USING (job_id) LEFT JOIN written USING (job_id)
LEFT JOIN (SELECT job_id, max(place) AS furthest FROM unseen_runs GROUP BY ALL) USING (job_id), constants
