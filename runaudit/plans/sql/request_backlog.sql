SELECT source_job_id, count(*) AS requests,
       count(*) FILTER (status = 'PENDING') AS pending, count(*) FILTER (status = 'RUNNING') AS running,
       count(*) FILTER (status = 'COMPLETED') AS completed, count(*) FILTER (status = 'FAILED') AS failed,
       min(requested_at) FILTER (status IN ('PENDING', 'RUNNING')) AS oldest_open_at,
       median((epoch_us(updated_at) - epoch_us(requested_at)) // 1000)
           FILTER (status = 'COMPLETED') AS median_turnaround_ms
FROM analysis_requests GROUP BY source_job_id
