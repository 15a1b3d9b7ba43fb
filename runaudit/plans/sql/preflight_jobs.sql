WITH candidates AS (
    SELECT job_id FROM watched_jobs UNION SELECT job_id FROM console_requests WHERE kind = 'register' AND job_id > 0
), unreadable AS (
    SELECT job_id, count(DISTINCT source_path) AS paths
    FROM (SELECT job_id, unnest(tasks).source_path AS source_path FROM job_catalog) ANTI JOIN readable USING (source_path)
    WHERE source_path <> '' GROUP BY job_id
)
SELECT job_id,
       CASE WHEN workload IN ('watcher', 'analyzer') THEN 'RESERVED'
            WHEN catalog_name IS NULL OR paths > 0 THEN 'NEEDS_PERMISSION' ELSE 'ELIGIBLE' END AS status,
       if(status = 'NEEDS_PERMISSION', if(catalog_name IS NULL, 'CAN_VIEW', 'CAN_READ'), NULL) AS missing_right,
       coalesce(paths, 0) AS unreadable_sources
FROM candidates LEFT JOIN jobs USING (job_id) LEFT JOIN unreadable USING (job_id)
