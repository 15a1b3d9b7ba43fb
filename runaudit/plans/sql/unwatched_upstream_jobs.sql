SELECT upstream AS job_id, count(*) AS active_downstream, min(hops) AS min_hops
FROM chains WHERE upstream NOT IN (FROM active) AND downstream IN (FROM active) GROUP BY upstream
