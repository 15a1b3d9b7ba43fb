SELECT ['job_day', 'job', 'day', 'all'][grouping(source_job_id, report_date) + 1] AS level, source_job_id, report_date,
       count(*) AS reports, count(*) FILTER (verdict = 'PASS') AS passed, count(*) FILTER (verdict = 'WARN') AS warned,
       count(*) FILTER (verdict = 'FAIL') AS failed, avg(score) AS mean_score, max(score) AS max_score
FROM (SELECT *, created_at::DATE AS report_date FROM run_reports)
GROUP BY CUBE (source_job_id, report_date) HAVING reports > 0
