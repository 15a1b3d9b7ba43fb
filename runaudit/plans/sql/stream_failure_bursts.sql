WITH failures AS (
    SELECT job_id, end_time,
           end_time > lag(end_time) OVER (PARTITION BY job_id ORDER BY end_time) + INTERVAL 6 HOUR AS after_pause
    FROM runs WHERE NOT succeeded AND end_ms > 0
)
SELECT job_id, min(end_time) AS first_end, max(end_time) AS last_end, count(*) AS failed_runs
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY job_id ORDER BY end_time) AS burst FROM failures)
GROUP BY job_id, burst HAVING failed_runs >= 2
