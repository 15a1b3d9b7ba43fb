SELECT (row_number() OVER (ORDER BY created_at DESC, source_run_id DESC))::INT AS position,
       * EXCLUDE (evidence_json, suggested_diff, policy_snapshot)
FROM run_reports QUALIFY position <= 50
