SELECT request_id, kind, job_id, reason FROM outcomes WHERE reason IS NOT NULL
