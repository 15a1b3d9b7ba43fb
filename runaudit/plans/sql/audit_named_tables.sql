WITH counts(table_name, source_run_id, row_count, keys, filled, negative_rows, freshness_days, expected) AS (
    SELECT 'orders', 0::BIGINT, count(*), count(DISTINCT o_orderkey), count(o_orderkey),
           count(*) FILTER (o_totalprice < 0), coalesce(DATE '2001-08-02' - max(o_orderdate)::DATE, 999),
           (SELECT count(DISTINCT l_orderkey) FROM lineitem)
    FROM orders
    UNION ALL
    SELECT 'lineitem', 0, count(*), count(DISTINCT l_orderkey || '/' || l_linenumber), count(l_orderkey + l_linenumber),
           count(*) FILTER (l_extendedprice < 0), coalesce(DATE '2001-11-07' - max(l_shipdate)::DATE, 999), NULL
    FROM lineitem
    UNION ALL
    SELECT 'customer', 0, count(*), count(DISTINCT c_custkey), count(c_custkey), count(*) FILTER (c_acctbal < 0), NULL,
           (SELECT count(DISTINCT o_custkey) FROM orders)
    FROM customer
    UNION ALL
    SELECT 'customer_ltv', run_id, row_count, customers, row_count - null_ids, negative_rows,
           coalesce(DATE '2025-04-01' - newest_date, 999),
           (SELECT count(DISTINCT customer_id) FROM customer_events WHERE source_run_id = run_id)
    FROM profiles
)
SELECT table_name, source_run_id, row_count, keys / if(expected = 0, 1, expected) AS completeness,
       freshness_days::INT AS freshness_days, row_count - filled AS null_keys, row_count - keys AS duplicate_keys,
       negative_rows,
       15 * (coalesce(completeness < 0.99, false)::INT + coalesce(freshness_days > 1, false)::INT
             + sign(null_keys) + sign(duplicate_keys) + sign(negative_rows))::DOUBLE AS score,
       CASE WHEN score >= 30 THEN 'FAIL' WHEN score > 0 THEN 'WARN' ELSE 'PASS' END AS verdict
FROM counts
