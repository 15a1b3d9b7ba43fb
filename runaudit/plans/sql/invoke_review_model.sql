WITH shown AS (
    SELECT run_id, sum(len(left(text, 50000))) AS characters,
           bool_or(regexp_matches(left(text, 50000), '[sS][uU][mM]\([aA][bB][sS]\(')) AS faulty
    FROM run_sources JOIN texts USING (source_path) GROUP BY run_id
)
SELECT run_id AS source_run_id, if(characters > 40000, 'FAILED', 'SUCCESS') AS status,
       if(status = 'SUCCESS', format('<SEMANTIC_VERDICT>{}</SEMANTIC_VERDICT>',
           CASE faulty WHEN true THEN 'FAIL' WHEN false THEN 'PASS' ELSE 'UNKNOWN' END), NULL) AS reply,
       if(status = 'FAILED', 'prompt too long', NULL) AS error
FROM runs LEFT JOIN shown USING (run_id)
