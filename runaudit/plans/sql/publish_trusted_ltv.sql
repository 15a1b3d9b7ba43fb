SELECT job_id, customer_id, source_run_id, ltv, as_of_date
FROM customer_ltv JOIN scored ON run_id = source_run_id
WHERE failed_checks = 0 AND isfinite(ltv)
QUALIFY row_number() OVER (PARTITION BY job_id, customer_id ORDER BY end_time DESC, run_id DESC) = 1
