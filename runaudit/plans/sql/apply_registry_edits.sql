WITH edited AS (
    SELECT job_id, arg_max(enabled, step) AS enabled, arg_max(policy_version, step) AS policy_version,
           max(catalog_name) FILTER (kind = 'register') AS registered_name, arg_min(actor, step) AS first_actor,
           min(received_at) AS first_at, max(received_at) AS last_at
    FROM outcomes WHERE reason IS NULL GROUP BY job_id
)
SELECT * FROM watched_jobs ANTI JOIN edited USING (job_id)
UNION ALL
SELECT e.job_id, coalesce(registered_name, job_name), e.enabled, if(e.enabled, 'ACTIVE', 'PAUSED'), e.policy_version,
       output_table_overrides, if(w.job_id IS NULL, first_actor, added_by), coalesce(added_at, first_at), last_at
FROM edited e LEFT JOIN watched_jobs w ON w.job_id = e.job_id
