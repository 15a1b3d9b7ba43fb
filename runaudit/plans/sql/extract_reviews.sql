SELECT call_id, source_run_id, verdict, finding, diff FROM calls WHERE source_run_id IS NOT NULL
