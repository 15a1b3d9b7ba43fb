WITH ranked AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, source_run_id DESC) AS place FROM run_reports)
SELECT scope, count(place) AS total, count(place) FILTER (verdict = 'PASS') AS passed, total - passed AS not_passed,
       arg_min(policy_version, place) AS policy_version
FROM unnest(['latest', 'all']) scopes(scope) LEFT JOIN ranked ON scope = 'all' OR place <= 50
GROUP BY scope
