WITH limits AS (
    SELECT coalesce(max(number['min_completeness']), 0.99) AS enough,
           coalesce(max(number['max_freshness_days']), 1) AS young, coalesce(max(number['medium']), 30) AS medium
    FROM policies WHERE policy_name = 'current'
), judged AS (
    SELECT *, is_check AND CASE metric WHEN 'completeness' THEN (number_value >= enough) IS NOT TRUE
                                       WHEN 'freshness_days' THEN (number_value <= young) IS NOT TRUE
                                       ELSE passed IS FALSE END AS fails
    FROM items, limits
), rescored AS (
    SELECT source_run_id, least(100, 15 * count(*) FILTER (fails) + if(bool_or(fails AND source = 'semantic_policy'), 35, 0)
        + if(bool_or(metric = 'result_state' AND text_value = 'SUCCESS'), 0, 25))::DOUBLE AS new_score
    FROM judged GROUP BY source_run_id HAVING bool_or(is_check)
)
SELECT source_run_id, score AS old_score, new_score, verdict AS old_verdict,
       CASE WHEN new_score >= medium THEN 'FAIL' WHEN new_score > 0 THEN 'WARN' ELSE 'PASS' END AS new_verdict
FROM run_reports JOIN rescored USING (source_run_id), limits
