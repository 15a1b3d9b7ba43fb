SELECT run_id, job_id, end_time, result AS result_state, scenario FROM unseen_runs
