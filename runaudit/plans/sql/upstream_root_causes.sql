WITH RECURSIVE failures AS (SELECT run_id, job_id, end_ms FROM runs WHERE NOT succeeded AND end_ms > 0),
causes AS MATERIALIZED (
    SELECT effect.run_id, effect.job_id, arg_max(cause.run_id, (cause.end_ms, cause.run_id)) AS cause_run_id
    FROM failures effect JOIN feeds ON downstream = effect.job_id JOIN failures cause ON cause.job_id = upstream
    WHERE effect.end_ms - cause.end_ms BETWEEN 1 AND 86400000 GROUP BY ALL
),
traced AS (
    SELECT run_id, job_id, NULL::BIGINT AS cause_run_id, run_id AS root_run_id, job_id AS root_job_id, 0 AS depth
    FROM failures ANTI JOIN causes USING (run_id)
    UNION ALL
    SELECT c.run_id, c.job_id, c.cause_run_id, root_run_id, root_job_id, depth + 1
    FROM causes c JOIN traced t ON t.run_id = c.cause_run_id
)
FROM traced
