SELECT call_id, source_run_id, endpoint, latency_ms,
       succeeded AND verdict = 'FAIL' AND position IS NOT NULL AS semantic_failed,
       CASE WHEN error IS NOT NULL THEN 'FAILED'
            WHEN semantic_failed AND NOT accepted THEN 'REJECTED' ELSE 'SUCCESS' END AS status,
       left(error, 2000) AS call_error
FROM patches JOIN runs ON run_id = source_run_id LEFT JOIN (FROM run_sources WHERE position = 1) USING (run_id)
