SELECT run_id, source_path, modified_at, (epoch_us(modified_at) - start_ms * 1000) // 1000 AS edited_after_ms,
       modified_at <= end_time AS during_run,
       EXISTS (FROM model_calls WHERE source_run_id = runs.run_id AND invoked_at >= modified_at) AS before_review
FROM runs JOIN (SELECT DISTINCT run_id, source_path FROM run_sources) USING (run_id)
JOIN workspace_files USING (source_path)
WHERE start_ms > 0 AND epoch_us(modified_at) > start_ms * 1000
