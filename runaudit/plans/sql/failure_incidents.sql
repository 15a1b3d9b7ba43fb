WITH numbered AS (
    SELECT *, lead(end_time) OVER in_order AS next_end, row_number() OVER in_order AS place,
           place - row_number() OVER (PARTITION BY job_id, succeeded ORDER BY end_time, run_id) AS stretch
    FROM runs WHERE end_ms > 0
    WINDOW in_order AS (PARTITION BY job_id ORDER BY end_time, run_id)
)
SELECT job_id, arg_min(run_id, place) AS first_run_id, arg_max(run_id, place) AS last_run_id, count(*) AS failed_runs,
       min(end_time) AS started_at, arg_max_null(next_end, place) AS recovered_at,
       epoch_ms(recovered_at) - epoch_ms(started_at) AS recovery_ms
FROM numbered WHERE NOT succeeded GROUP BY job_id, stretch
