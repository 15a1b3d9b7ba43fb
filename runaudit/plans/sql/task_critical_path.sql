WITH RECURSIVE listed AS (
    FROM (SELECT job_id, unnest(tasks, max_depth := 2) FROM job_catalog) WHERE task_key IS NOT NULL
),
job_tasks AS (SELECT DISTINCT job_id, task_key FROM listed),
needs AS MATERIALIZED (
    SELECT DISTINCT n.* FROM (SELECT job_id, task_key, unnest(depends_on) AS needed FROM listed) n
    JOIN job_tasks t ON t.job_id = n.job_id AND t.task_key = needed
),
all_needs AS (
    FROM needs
    UNION
    SELECT a.job_id, a.task_key, n.needed FROM all_needs a JOIN needs n ON n.job_id = a.job_id AND n.task_key = a.needed
),
weights AS MATERIALIZED (
    SELECT job_id, run_id, task_key, coalesce(duration_ms, 0) AS weight
    FROM (SELECT DISTINCT job_id, run_id FROM run_timeline) JOIN job_tasks USING (job_id)
    LEFT JOIN task_runs USING (job_id, run_id, task_key)
),
paths AS (
    FROM weights WHERE job_id NOT IN (SELECT job_id FROM all_needs WHERE task_key = needed)
    UNION
    SELECT w.job_id, w.run_id, w.task_key, p.weight + w.weight
    FROM paths p JOIN needs n ON n.job_id = p.job_id AND n.needed = p.task_key
    JOIN weights w ON w.job_id = p.job_id AND w.run_id = p.run_id AND w.task_key = n.task_key
)
FROM (SELECT job_id, run_id, count(*)::INT AS tasks, sum(weight)::BIGINT AS total_ms FROM weights GROUP BY ALL)
LEFT JOIN (SELECT job_id, run_id, max(weight) AS critical_ms FROM paths GROUP BY ALL) USING (job_id, run_id)
