SELECT job_id, row_number() OVER (ORDER BY enabled DESC, updated_at DESC, job_id) AS position,
       coalesce(catalog_name, w.job_name) AS job_name, enabled, w.status, policy_version,
       last_run_id, last_checked_at, s.status AS watcher_status, catalog_name IS NOT NULL AS permission_ready,
       if(permission_ready, NULL,
          'The audit service can''t see this job. Grant it CAN_VIEW, or pause the job if it is gone.'
       ) AS permission_message
FROM watched_jobs w LEFT JOIN watcher_state s USING (job_id) LEFT JOIN jobs USING (job_id)
