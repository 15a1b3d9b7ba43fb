SELECT run_id, job_id, poll_cursor.t AS cursor_end_time, poll_cursor.id AS cursor_run_id, place <= poll_cursor AS is_late
FROM polled_runs
