SELECT source_run_id, count(*) AS transactions, count(*) FILTER (event_date > end_date) AS future_rows,
       (max(event_date - end_date) FILTER (event_date > end_date))::INT AS max_days_ahead,
       count(*) - count(event_date) AS undated_rows,
       count(*) FILTER (isfinite(amount) AND amount > 0 AND kind IN ('refund', 'cancellation')) AS positive_refunds,
       future_rows = 0 AND positive_refunds = 0 AS passed
FROM customer_events JOIN runs ON run_id = source_run_id
LEFT JOIN (SELECT event_type, lower(regexp_replace(event_type, padding, '', 'g')) AS kind
           FROM (SELECT DISTINCT event_type FROM customer_events), constants) USING (event_type)
GROUP BY source_run_id
