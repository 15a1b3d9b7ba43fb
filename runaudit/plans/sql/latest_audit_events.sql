SELECT (row_number() OVER (ORDER BY received_at DESC, request_id DESC))::INT AS position,
       request_id, job_id, action, actor, policy_version, received_at AS event_time
FROM outcomes WHERE reason IS NULL QUALIFY position <= 30
