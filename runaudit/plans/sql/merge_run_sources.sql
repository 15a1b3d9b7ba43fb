WITH history AS (
    FROM run_timeline WHERE task_key IS NULL AND result_state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id, run_id ORDER BY period_end DESC, result_state DESC) = 1
)
SELECT job_id, run_id,
       CASE WHEN result IS NULL THEN 'history' WHEN period_end IS NULL THEN 'live' ELSE 'both' END AS origin,
       coalesce(runs.end_time, period_end) AS end_time, coalesce(result, history.result_state) AS result_state,
       coalesce(result <> history.result_state, false) AS results_differ
FROM runs FULL JOIN history USING (job_id, run_id)
