SELECT run_id AS source_run_id, row_count, customers AS distinct_customers, null_ids, negative_rows, newest_date,
       (end_date - newest_date)::INT AS freshness_days,
       if(end_date IS NULL, NULL,
          (SELECT count(*) FROM customer_ltv o
           WHERE o.source_run_id = profiles.run_id AND as_of_date < end_date - 1)) AS stale_rows
FROM profiles LEFT JOIN runs USING (run_id)
