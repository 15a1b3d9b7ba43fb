SELECT endpoint, count(*) AS runs,
       count(*) FILTER (formula = 'gross' AND model_verdict = 'FAIL') AS caught,
       count(*) FILTER (formula = 'gross' AND model_verdict = 'PASS') AS missed,
       count(*) FILTER (formula = 'net' AND model_verdict = 'FAIL') AS false_alarms,
       caught / nullif(caught + false_alarms, 0) AS "precision", caught / nullif(caught + missed, 0) AS recall
FROM formulas JOIN reviews ON run_id = source_run_id
WHERE formula IN ('net', 'gross') AND model_verdict IN ('PASS', 'FAIL')
GROUP BY endpoint
