WITH sides AS (
    SELECT source_run_id, coalesce(list_distinct(i.ids), []) AS taken, coalesce(list_distinct(o.ids), []) AS given
    FROM (SELECT source_run_id, list(customer_id) AS ids FROM customer_events GROUP BY ALL) i
    FULL JOIN (SELECT source_run_id, list(customer_id) AS ids FROM customer_ltv GROUP BY ALL) o USING (source_run_id)
)
SELECT source_run_id, len(taken) AS input_customers, len(given) AS output_customers,
       len(taken) - len(list_intersect(taken, given)) AS missing_customers,
       len(given) - len(list_intersect(taken, given)) AS extra_customers, len(taken) = len(given) AS counts_agree
FROM sides
