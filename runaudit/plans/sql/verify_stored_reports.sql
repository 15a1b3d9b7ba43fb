SELECT source_run_id, coalesce(sha256(policy_snapshot) = policy_hash, false) AS hash_ok, expected_score,
       coalesce(expected_score = score, false) AS score_ok,
       verdict = CASE WHEN score >= 30 THEN 'FAIL' WHEN score > 0 THEN 'WARN' ELSE 'PASS' END
           AND severity = CASE WHEN score >= 80 THEN 'CRITICAL' WHEN score >= 60 THEN 'HIGH'
                               WHEN score >= 30 THEN 'MEDIUM' WHEN score > 0 THEN 'LOW' ELSE 'NONE' END AS labels_ok
FROM run_reports
LEFT JOIN (
    SELECT source_run_id, least(100, 15 * count(*) FILTER (is_check AND NOT passed)
        + if(bool_or(source = 'semantic_policy' AND NOT passed), 35, 0)
        + if(bool_or(metric = 'result_state' AND text_value = 'SUCCESS'), 0, 25))::DOUBLE AS expected_score
    FROM items GROUP BY source_run_id
) USING (source_run_id)
