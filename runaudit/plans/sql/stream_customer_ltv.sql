SELECT customer_id, count(*) AS transactions, round(sum(amount), 2) AS ltv, max(event_date) AS as_of_date
FROM customer_events GROUP BY customer_id
