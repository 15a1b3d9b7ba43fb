SELECT run_id, job_id,
       CASE WHEN run_id NOT IN (SELECT run_id FROM run_sources) THEN 'no_sources'
            WHEN run_id NOT IN (SELECT run_id FROM run_sources JOIN readable USING (source_path))
                THEN 'unreadable_sources'
            WHEN model_verdict IS NULL THEN 'no_call'
            WHEN reviews.error IS NOT NULL THEN 'call_failed' ELSE 'no_verdict' END AS reason
FROM scored LEFT JOIN reviews USING (run_id)
WHERE verdict = 'PASS' AND (model_verdict IS DISTINCT FROM 'PASS'
                            OR run_id NOT IN (SELECT run_id FROM run_sources JOIN readable USING (source_path)))
