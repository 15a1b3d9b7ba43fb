WITH starters AS (FROM jobs WHERE list_contains(tags, 'starter'))
SELECT * FROM watched_jobs ANTI JOIN starters USING (job_id)
UNION ALL
SELECT job_id, catalog_name, true, 'ACTIVE', coalesce(policy_version, '1.0.0'), output_table_overrides,
       if(added_at IS NULL, 'installer', added_by), coalesce(added_at, as_of), as_of
FROM starters LEFT JOIN watched_jobs USING (job_id), constants
