SELECT run_id, job_id, execution_ms, list_median(history) AS median_ms, list_mad(history) AS mad_ms,
       0.6745::DOUBLE * (execution_ms - median_ms) / nullif(mad_ms, 0) AS z_score
FROM (
    SELECT *, (list(execution_ms::DOUBLE) FILTER (succeeded) OVER earlier)[-20:] AS history
    FROM runs WHERE execution_ms >= 0
    WINDOW earlier AS (
        PARTITION BY job_id ORDER BY listed_at, end_time, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE len(history) >= 5 AND if(mad_ms = 0, execution_ms <> median_ms, abs(z_score) > 3.5)
