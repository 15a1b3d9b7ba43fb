SELECT run_id AS source_run_id, position, coalesce(task_key, 'unknown') AS task_key, s.source_path,
       text IS NOT NULL AS captured,
       coalesce(left(text, 50000), 'Unable to capture ' || s.source_path || ': '
           || coalesce(left(f.error, 300), if(f.source_path IS NULL, 'not found', 'bad content'))) AS source_text
FROM run_sources s
LEFT JOIN workspace_files f ON f.source_path = s.source_path
LEFT JOIN texts ON texts.source_path = s.source_path
