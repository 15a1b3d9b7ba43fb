SELECT term, job_id, catalog_name AS job_name, job_id IN (SELECT job_id FROM watched_jobs) AS registered,
       coalesce((SELECT nullif(arg_max(policy_version, (created_at, source_run_id)), '') FROM run_reports), '1.1.0')
           AS proposed_version
FROM jobs, unnest(['ltv', '14', 'übersicht', '7@', '%', '']) terms(term)
WHERE contains(lower(catalog_name), term) OR contains(job_id::VARCHAR, term) OR contains(lower(owner), term)
QUALIFY row_number() OVER (PARTITION BY term ORDER BY job_id) <= 40
