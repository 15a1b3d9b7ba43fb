SELECT customer_id, round(sum(amount), 2) AS ltv, max(event_date) AS as_of_date,
       'normal' AS scenario, 1::BIGINT AS source_run_id
FROM customer_events GROUP BY customer_id
