SELECT invoked_at::DATE AS call_date, endpoint, if(source_run_id IS NULL, 'question', 'review') AS purpose,
       if(error IS NULL, 'SUCCESS', 'FAILED') AS status, count(*) AS calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       count(*) - count(input_tokens + output_tokens) AS unmetered_calls,
       quantile_cont(latency_ms, 0.5) AS median_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM model_calls GROUP BY ALL
