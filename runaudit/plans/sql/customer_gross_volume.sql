SELECT customer_id, round(sum(abs(amount)) FILTER (isfinite(amount)), 2) AS gross_volume,
       round(sum(amount) FILTER (isfinite(amount)), 2) AS net_value,
       round(gross_volume - net_value, 2) AS overstatement, max(event_date) AS as_of_date
FROM customer_events GROUP BY customer_id
