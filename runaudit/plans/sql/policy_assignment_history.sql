WITH starts AS (
    SELECT s.job_id, s.step, s.enabled, s.policy_version, coalesce(received_at, updated_at) AS valid_from
    FROM states s LEFT JOIN edits USING (job_id, step) LEFT JOIN watched_jobs USING (job_id)
    WHERE s.enabled IS NOT NULL
    QUALIFY (s.enabled, s.policy_version) IS DISTINCT FROM
            lag((s.enabled, s.policy_version)) OVER (PARTITION BY s.job_id ORDER BY s.step)
)
SELECT job_id, (row_number() OVER in_order)::INT AS stretch_no, enabled, policy_version, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY job_id ORDER BY step)
