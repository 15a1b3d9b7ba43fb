WITH redone AS (SELECT run_id AS source_run_id FROM runs WHERE NOT succeeded)
SELECT source_run_id, rewritten, count(*) AS row_count, round(sum(ltv) FILTER (isfinite(ltv)), 2) AS total_ltv,
       max(as_of_date) AS newest_date
FROM (
    SELECT source_run_id, false AS rewritten, ltv, as_of_date FROM customer_ltv ANTI JOIN redone USING (source_run_id)
    UNION ALL
    SELECT source_run_id, true, round(sum(amount), 2), max(event_date)
    FROM customer_events SEMI JOIN redone USING (source_run_id) GROUP BY source_run_id, customer_id
)
GROUP BY ALL
