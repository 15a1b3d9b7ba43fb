SELECT run_id, job_id, end_time, duration_ms, result AS result_state, scenario FROM runs
