SELECT source_run_id, customer_id, ltv, as_of_date, customer_id IS NULL AS null_id,
       count(customer_id) OVER (PARTITION BY source_run_id, customer_id) > 1 AS duplicate_id,
       coalesce(ltv < 0, false) AS negative_ltv
FROM customer_ltv QUALIFY null_id OR duplicate_id OR negative_ltv
