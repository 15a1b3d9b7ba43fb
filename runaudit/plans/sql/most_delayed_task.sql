SELECT job_id, run_id, task_key, duration_ms, list_median(history) AS usual_ms, duration_ms - usual_ms AS excess_ms
FROM (
    SELECT *, (list(duration_ms::DOUBLE) FILTER (succeeded) OVER earlier)[-20:] AS history FROM task_runs
    WINDOW earlier AS (
        PARTITION BY job_id, task_key ORDER BY end_time, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE len(history) >= 5
QUALIFY row_number() OVER (PARTITION BY job_id, run_id ORDER BY excess_ms DESC, task_key) = 1
