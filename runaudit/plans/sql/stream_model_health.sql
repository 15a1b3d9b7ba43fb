SELECT endpoint, time_bucket(INTERVAL 15 MINUTE, invoked_at) - to_minutes(minutes) AS period_start,
       count(*) AS calls, count(error) AS failed_calls, count(*) FILTER (error LIKE '429%') AS throttled_calls,
       avg(latency_ms) FILTER (error IS NULL) AS mean_latency_ms
FROM model_calls, unnest([0, 15, 30, 45]) offsets(minutes) GROUP BY ALL
