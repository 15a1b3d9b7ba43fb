SELECT source_run_id, customer_id,
       CASE WHEN written IS NULL THEN 'missing' WHEN was_read IS NULL THEN 'unexpected'
            WHEN written > 1 THEN 'repeated'
            WHEN (ltv IS NULL) <> (expected_ltv IS NULL) OR NOT isfinite(ltv) OR NOT isfinite(expected_ltv)
                 OR abs(ltv - expected_ltv) > 0.005 THEN 'wrong' END AS problem,
       expected_ltv, if(written = 1 AND isfinite(ltv), ltv, NULL) AS reported_ltv, coalesce(written, 0) AS output_rows
FROM (SELECT source_run_id, customer_id, round(sum(amount), 2) AS expected_ltv, true AS was_read
      FROM customer_events GROUP BY source_run_id, customer_id)
FULL JOIN (SELECT source_run_id, customer_id, count(*) AS written, max(ltv) AS ltv
           FROM customer_ltv GROUP BY ALL) USING (source_run_id, customer_id)
WHERE customer_id IS NOT NULL AND problem IS NOT NULL AND source_run_id IN (SELECT run_id FROM runs WHERE succeeded)
