WITH accepted AS (
    SELECT * FROM outcomes WHERE reason IS NULL
),
activations AS (
    SELECT a.job_id, max(a.received_at) AS activated_at FROM accepted a JOIN edits e USING (request_id)
    WHERE a.kind = 'register' OR e.enabled GROUP BY ALL
),
audited AS (
    SELECT job_id FROM active ANTI JOIN accepted USING (job_id)
    UNION SELECT job_id FROM accepted GROUP BY job_id HAVING arg_max(enabled, step)
),
asked_for AS (
    SELECT run_id FROM runs JOIN activations USING (job_id)
    WHERE run_id NOT IN (SELECT source_run_id FROM analysis_requests)
      AND (end_time > activated_at OR EXISTS (
          FROM console_requests a
          WHERE a.kind = 'backfill' AND a.job_id = runs.job_id
            AND coalesce(a.source_run_id = run_id, a.received_at BETWEEN end_time AND end_time + INTERVAL 24 HOUR)))
)
SELECT run_id AS source_run_id, job_id AS source_job_id, scenario, current_locale AS report_locale,
       'PENDING' AS status, as_of AS requested_at
FROM runs SEMI JOIN audited USING (job_id), locale_now, constants
WHERE run_id IN (SELECT run_id FROM missed UNION SELECT run_id FROM asked_for)
