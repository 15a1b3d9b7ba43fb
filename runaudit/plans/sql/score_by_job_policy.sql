SELECT run_id, job_id, policy_version,
       if(succeeded,
          (completeness < coalesce(number['min_completeness'], 0.99))::INT
              + (newest_date IS NULL OR freshness_days > coalesce(number['max_freshness_days'], 1))::INT + broken_rules,
          2)::INT AS failed_checks,
       least(15 * failed_checks + if(succeeded, 0, 25) + if(semantic_failed, 50, 0), 100)::DOUBLE AS score,
       CASE WHEN score >= coalesce(number['medium'], 30) THEN 'FAIL' WHEN score > 0 THEN 'WARN' ELSE 'PASS' END AS verdict
FROM measured JOIN watched_jobs USING (job_id) LEFT JOIN policies ON policy_name = policy_version
