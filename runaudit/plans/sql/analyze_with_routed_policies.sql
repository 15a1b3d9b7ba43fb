WITH requests AS (
    SELECT source_run_id, source_job_id AS job_id FROM analysis_requests WHERE status IN ('PENDING', 'RUNNING')
),
routed AS (
    SELECT source_run_id, policy_name,
           CASE WHEN policy_version = policy_name AND policy_name <> '1.1.0' THEN 1
                WHEN starts_with(lower(regexp_replace(c.job_name, padding, '', 'g')), lower(setting['match_name'])) THEN 2
                WHEN list_contains([lower(t) FOR t IN tags], lower(setting['match_tag'])) THEN 3
                WHEN lower(owner) = lower(setting['match_owner']) THEN 4
                WHEN lower(workload) = lower(setting['match_workload']) THEN 5 END AS level
    FROM requests LEFT JOIN job_catalog c USING (job_id) LEFT JOIN watched_jobs USING (job_id), policies, constants
    WHERE text IS NOT NULL AND policy_name <> 'current' AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_run_id ORDER BY level, policy_name) = 1
)
SELECT source_run_id, policy_name, hash AS policy_hash,
       least(if(succeeded,
                15 * ((completeness < coalesce(number['min_completeness'], 0.99))::INT + broken_rules
                      + (newest_date IS NULL OR freshness_days > coalesce(number['max_freshness_days'], 1))::INT),
                55) + if(semantic_failed, 50, 0), 100)::DOUBLE AS score,
       CASE WHEN score >= coalesce(number['medium'], 30) THEN 'FAIL' WHEN score > 0 THEN 'WARN' ELSE 'PASS' END AS verdict
FROM (SELECT source_run_id, coalesce(policy_name, 'current') AS policy_name
      FROM requests LEFT JOIN routed USING (source_run_id))
JOIN measured ON run_id = source_run_id LEFT JOIN policies USING (policy_name)
