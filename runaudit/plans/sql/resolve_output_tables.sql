WITH listed AS (
    SELECT job_id, unnest(string_split(output_table_overrides, ',')) AS name, 'override' AS origin FROM watched_jobs
    UNION ALL
    SELECT job_id, unnest(output_tables), 'lineage' FROM job_catalog
), chosen AS (
    SELECT DISTINCT job_id, lower(regexp_replace(name, padding, '', 'g')) AS table_name, origin
    FROM listed, constants WHERE table_name <> ''
    QUALIFY rank() OVER (PARTITION BY job_id ORDER BY origin = 'lineage') = 1
)
SELECT job_id, table_name, coalesce(origin, 'none') AS origin FROM watched_jobs LEFT JOIN chosen USING (job_id)
