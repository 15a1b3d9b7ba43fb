SELECT *, 0::BIGINT AS new_runs FROM watcher_state ANTI JOIN active USING (job_id)
UNION ALL
SELECT job_id, coalesce(furthest.t, last_end_time, epoch), coalesce(furthest.id, last_run_id, 0), as_of, 'OK',
       coalesce(taken, 0)
FROM active LEFT JOIN watcher_state USING (job_id)
LEFT JOIN (SELECT job_id, max(place) AS furthest, count(*) AS taken FROM unseen_runs GROUP BY ALL) USING (job_id),
     constants
