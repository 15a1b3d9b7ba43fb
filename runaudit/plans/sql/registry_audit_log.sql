SELECT request_id, job_id, action, actor, enabled, policy_version, received_at AS event_time
FROM outcomes WHERE reason IS NULL
