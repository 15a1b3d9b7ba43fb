SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY end_time, run_id))::INT AS seq,
       run_id, end_time, result AS result_state
FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY end_time DESC, run_id DESC) <= 25)
