WITH matches AS (
    SELECT job_id, policy_name,
           CASE WHEN policy_version = policy_name AND policy_name <> '1.1.0' THEN 1
                WHEN starts_with(name, lower(setting['match_name'])) THEN 2
                WHEN list_contains([lower(t) FOR t IN tags], lower(setting['match_tag'])) THEN 3
                WHEN lower(owner) = lower(setting['match_owner']) THEN 4
                WHEN lower(workload) = lower(setting['match_workload']) THEN 5 END AS level
    FROM (SELECT *, lower(regexp_replace(job_name, padding, '', 'g')) AS name FROM job_catalog, constants)
    LEFT JOIN watched_jobs USING (job_id), policies
    WHERE text IS NOT NULL AND policy_name <> 'current' AND level IS NOT NULL
    QUALIFY level = min(level) OVER (PARTITION BY job_id)
)
SELECT job_id, coalesce(['explicit', 'name', 'tag', 'owner', 'workload'][min(level)], 'fallback') AS route,
       coalesce(min(policy_name), 'current') AS policy_name, count(level) AS candidates
FROM job_catalog LEFT JOIN matches USING (job_id) GROUP BY job_id
