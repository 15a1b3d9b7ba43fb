WITH written AS (
    SELECT run_id, job_id, coalesce(ids, []) AS these, lag(run_id) OVER in_order AS previous_run_id,
           coalesce(lag(ids) OVER in_order, []) AS those
    FROM runs
    LEFT JOIN (SELECT source_run_id AS run_id, list_distinct(list(customer_id)) AS ids
               FROM customer_ltv GROUP BY ALL) USING (run_id)
    WHERE succeeded
    WINDOW in_order AS (PARTITION BY job_id ORDER BY end_time, run_id)
)
SELECT run_id, job_id, previous_run_id, len(these) AS customers, len(those) AS previous_customers,
       len(these) - len(list_intersect(these, those)) AS gained, len(those) - len(list_intersect(these, those)) AS lost
FROM written WHERE previous_run_id IS NOT NULL
