SELECT run_id AS source_run_id, row_count, null_ids, row_count - customers AS duplicate_ids, negative_rows, newest_date
FROM profiles
