SELECT run_id, job_id, call_id, (epoch_us(invoked_at) - epoch_us(listed_at)) // 1000 AS delay_ms, call_id IS NULL AS overdue
FROM runs SEMI JOIN active USING (job_id)
LEFT JOIN model_calls ON source_run_id = run_id AND error IS NULL
    AND invoked_at BETWEEN listed_at AND listed_at + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY invoked_at, call_id) = 1
