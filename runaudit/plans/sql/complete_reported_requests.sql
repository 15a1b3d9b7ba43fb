SELECT source_run_id, if(repaired, 'COMPLETED', status) AS status, if(repaired, as_of, updated_at) AS updated_at,
       error, repaired
FROM (
    SELECT q.*, coalesce(status <> 'COMPLETED' AND created_at >= requested_at, false) AS repaired
    FROM analysis_requests q LEFT JOIN run_reports USING (source_run_id)
), constants
