SELECT job_id, run_id, min(period_start) AS start_time, max(period_end) AS end_time,
       count(*) AS slices, count(result_state) AS attempts,
       sum(greatest((epoch_us(period_end) - epoch_us(period_start)) // 1000, 0))::BIGINT AS active_ms,
       arg_max(result_state, (period_end, result_state)) AS result_state
FROM (SELECT DISTINCT * FROM run_timeline WHERE task_key IS NULL) GROUP BY job_id, run_id
