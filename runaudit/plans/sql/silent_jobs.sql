SELECT job_id, count(*) AS runs, max(end_time) AS last_end, epoch_ms(as_of) - max(end_ms) AS silent_ms,
       median(gap_ms) AS usual_gap_ms
FROM (
    SELECT *, end_ms - lag(end_ms) OVER (PARTITION BY job_id ORDER BY end_ms) AS gap_ms
    FROM runs SEMI JOIN active USING (job_id) WHERE end_ms > 0
), constants
GROUP BY job_id, as_of HAVING count(gap_ms) >= 5 AND silent_ms > 3 * usual_gap_ms
