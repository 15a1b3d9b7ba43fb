SELECT count(*) AS watched, count(*) FILTER (enabled) AS enabled_jobs, count(*) FILTER (NOT enabled) AS paused_jobs,
       count(*) - count(catalog_name) AS inaccessible_jobs
FROM watched_jobs LEFT JOIN jobs USING (job_id)
