WITH slices AS (SELECT DISTINCT * FROM run_timeline WHERE task_key IS NOT NULL),
stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY job_id, run_id, task_key ORDER BY since) AS until
    FROM (SELECT DISTINCT job_id, run_id, task_key, unnest([period_start, period_end]) AS since FROM slices)
),
busy AS (
    SELECT job_id, run_id, task_key, sum(epoch_us(until) - epoch_us(since)) // 1000 AS covered_ms
    FROM stretches t
    WHERE EXISTS (FROM slices s WHERE s.job_id = t.job_id AND s.run_id = t.run_id AND s.task_key = t.task_key
                  AND period_start <= since AND period_end >= until)
    GROUP BY ALL
),
tasks AS (
    SELECT job_id, run_id, task_key, min(period_start) AS start_time, max(period_end) AS end_time,
           count(result_state) AS attempts, arg_max(result_state, (period_end, result_state)) AS result_state
    FROM slices GROUP BY job_id, run_id, task_key
)
SELECT job_id, run_id, task_key, start_time, end_time,
       (epoch_us(start_time) - min(epoch_us(start_time)) OVER (PARTITION BY job_id, run_id)) // 1000 AS offset_ms,
       coalesce(covered_ms, 0)::BIGINT AS busy_ms, attempts, result_state
FROM tasks LEFT JOIN busy USING (job_id, run_id, task_key)
