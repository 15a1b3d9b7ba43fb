SELECT job_id, arg_max(enabled, step) AS enabled, arg_max(policy_version, step) AS policy_version,
       count(*) FILTER (step > 0 AND reason IS NULL) AS accepted_edits, count(reason) AS rejected_edits
FROM states GROUP BY job_id HAVING count(states.enabled) > 0
