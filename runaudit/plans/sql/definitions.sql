-- Terms that the statements share. Every statement is run below this WITH clause, in the time zone UTC.
WITH RECURSIVE
constants AS (
    SELECT TIMESTAMPTZ '2025-04-01 00:00:00+00' AS as_of,
           TIMESTAMPTZ '1970-01-01 00:00:00+00' AS epoch,
           '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS padding,
           '\r\n|\n|\r' AS line_end,
           '[A-Za-z0-9][A-Za-z0-9._-]{0,31}' AS version_form
),

runs AS (
    SELECT run_id, job_id, start_ms, end_ms, state_message, setup_ms, queue_ms, execution_ms, listed_at,
           epoch_ms(coalesce(end_ms, 0))::TIMESTAMPTZ AS end_time,
           epoch_ms(coalesce(end_ms, 0))::DATE AS end_date,
           greatest(coalesce(end_ms, 0) - coalesce(start_ms, 0), 0) AS duration_ms,
           coalesce(result_state, 'UNKNOWN') AS result,
           result = 'SUCCESS' AS succeeded,
           list_filter(parameters, lambda p: p.name = 'scenario') AS labels,
           CASE WHEN len(labels) > 0 THEN labels[-1].value ELSE 'unknown' END AS scenario,
           list_filter(tasks, lambda t: t IS NOT NULL) AS own_tasks
    FROM (SELECT DISTINCT * FROM job_runs)
    WHERE life_cycle_state IN ('TERMINATED', 'INTERNAL_ERROR', 'SKIPPED')
),
jobs AS (
    SELECT *, coalesce(nullif(job_name, ''), 'Job ' || job_id) AS catalog_name FROM job_catalog
),
active AS (
    SELECT job_id FROM watched_jobs WHERE enabled AND status = 'ACTIVE'
),
placed_runs AS (
    SELECT runs.*, {'t': end_time, 'id': run_id} AS place,
           {'t': coalesce(last_end_time, epoch), 'id': coalesce(last_run_id, 0)} AS stored_cursor
    FROM runs LEFT JOIN watcher_state USING (job_id), constants
),
unseen_runs AS (
    SELECT * FROM placed_runs SEMI JOIN active USING (job_id) WHERE place > stored_cursor
),
polled_runs AS (
    SELECT *, greatest(stored_cursor, max(place) OVER earlier_polls) AS poll_cursor
    FROM placed_runs
    WINDOW earlier_polls AS (
        PARTITION BY job_id ORDER BY epoch_us(listed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
locale_changes AS (
    SELECT * FROM console_requests WHERE kind = 'locale' AND locale IN ('ko', 'en')
),
locale_now AS (
    SELECT coalesce(arg_max(locale, (received_at, request_id)), 'ko') AS current_locale
    FROM locale_changes, constants WHERE received_at <= as_of
),
ticked_requests AS (
    SELECT q.source_run_id, q.source_job_id, q.scenario, q.report_locale,
           CASE WHEN dead.run_id IS NOT NULL THEN 'FAILED'
                WHEN q.status = 'PENDING' THEN 'RUNNING' ELSE q.status END AS status,
           q.requested_at,
           if(dead.run_id IS NOT NULL OR q.status = 'PENDING', as_of, q.updated_at) AS updated_at,
           if(dead.run_id IS NULL, q.error,
              coalesce(nullif(left(dead.state_message, 1000), ''), 'Analyzer terminated without a report')) AS error
    FROM analysis_requests q
    LEFT JOIN runs dead ON dead.run_id = q.analyzer_run_id AND NOT dead.succeeded AND q.status = 'RUNNING', constants
    UNION ALL
    SELECT run_id, job_id, scenario, current_locale, 'RUNNING', as_of, as_of, NULL
    FROM unseen_runs ANTI JOIN analysis_requests ON run_id = source_run_id, locale_now, constants
),

-- Text is decoded by cutting its bytes into whole and broken UTF-8 sequences and replacing the broken ones.
utf8 AS (
    SELECT '[89AB].' AS tail,
           'E0[AB].|ED[89].|E[1-9ABCEF]' || tail AS two_of_three,
           'F0[9AB].|F48.|F[123]' || tail AS two_of_four,
           format('(?:[0-7].)+|(?:C[2-9A-F]|D.|{0}){2}|(?:{1}){2}{2}', two_of_three, two_of_four, tail) AS whole,
           format('{0}|{1}|(?:{2})(?:{3})?|..', whole, two_of_three, two_of_four, tail) AS piece
),
readable AS (
    SELECT source_path, content_base64 FROM workspace_files
    WHERE error IS NULL
      AND regexp_full_match(content_base64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
),
texts AS MATERIALIZED (
    SELECT source_path,
           try(from_base64(content_base64)) AS bytes,
           coalesce(try(decode(bytes)), decode(unhex(array_to_string(list_transform(
               regexp_extract_all(hex(bytes), piece), lambda p: if(regexp_full_match(p, whole), p, 'EFBFBD')
           ), '')))) AS text
    FROM readable, utf8
),
run_sources AS (
    SELECT run_id, generate_subscripts(sources, 1)::INT AS position, unnest(sources, recursive := true)
    FROM (
        SELECT run_id, list_filter(
            if(len(own_tasks) > 0, own_tasks,
               list_transform(jobs.tasks, lambda t: {'task_key': t.task_key, 'source_path': t.source_path})),
            lambda t: t.source_path <> '') AS sources
        FROM runs LEFT JOIN jobs USING (job_id)
    )
),

policy_lines AS (
    SELECT source_path, number, regexp_extract(line, '^[ \t]*(- |[a-z_]+:)', 1) AS marker,
           regexp_replace(regexp_replace(regexp_replace(line, '^[ \t]*(- |[a-z_]+:)', ''), padding, '', 'g'),
                          '^"(.*)"$', '\1') AS rest,
           regexp_replace(rest, padding, '', 'g') = '' AS blank
    FROM (
        SELECT source_path, padding, unnest(regexp_split_to_array(text, line_end)) AS line,
               generate_subscripts(regexp_split_to_array(text, line_end), 1) AS number
        FROM texts, constants WHERE source_path LIKE '/policies/%'
    )
),
policy_settings AS (
    SELECT source_path, map(list(name), list(value)) AS setting,
           map(list(name), list(if(regexp_full_match(value, '[0-9]+(\.[0-9]+)?'), value, NULL)::DOUBLE)) AS number
    FROM (
        SELECT source_path, rtrim(marker, ':') AS name, nullif(arg_min(rest, number), '') AS value
        FROM policy_lines GROUP BY ALL
    )
    GROUP BY source_path
),
policies AS (
    SELECT regexp_extract(source_path, '^/policies/([^/]+)\.yml$', 1) AS policy_name, text, sha256(text) AS hash,
           setting, number,
           (SELECT count(*) FROM policy_lines l
            WHERE l.source_path = f.source_path AND marker = '- ' AND NOT blank)::INT AS instruction_count
    FROM workspace_files f LEFT JOIN texts USING (source_path) LEFT JOIN policy_settings USING (source_path)
    WHERE policy_name <> ''
),

sections AS (
    SELECT call_id, tag, instr(reply, '<' || tag || '>') AS opens, instr(reply, '</' || tag || '>') AS closes,
           regexp_replace(reply[opens + len(tag) + 2:closes - 1], padding, '', 'g') AS body
    FROM model_calls, unnest(['SEMANTIC_VERDICT', 'SEMANTIC_FINDING', 'DIFF']) tags(tag), constants
    WHERE error IS NULL AND opens > 0 AND closes > opens
),
calls AS (
    SELECT model_calls.*,
           coalesce(upper(v.body), 'UNKNOWN') AS verdict,
           coalesce(left(f.body, 2000), '') AS finding,
           if(contains(d.body, chr(10)), d.body[instr(d.body, chr(10)) + 1:], '') AS after_first_line,
           CASE WHEN starts_with(d.body, '```')
                THEN regexp_replace(regexp_replace(after_first_line, '(?s)^(.*)```.*$', '\1'), padding, '', 'g')
                ELSE coalesce(d.body, '') END AS diff
    FROM model_calls
    LEFT JOIN (FROM sections WHERE tag = 'SEMANTIC_VERDICT') v USING (call_id)
    LEFT JOIN (FROM sections WHERE tag = 'SEMANTIC_FINDING') f USING (call_id)
    LEFT JOIN (FROM sections WHERE tag = 'DIFF') d USING (call_id), constants
),
reviews AS (
    SELECT source_run_id AS run_id, verdict AS model_verdict, finding, error, endpoint FROM calls
    WHERE source_run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_run_id ORDER BY invoked_at DESC, call_id DESC) = 1
),
patch_parts AS (
    SELECT calls.*, regexp_split_to_array(diff, line_end) AS diff_lines,
           array_to_string(diff_lines[1:2], chr(10)) AS header,
           list_filter(diff_lines, lambda l: l LIKE '-%' AND l NOT LIKE '---%') AS removed,
           len(list_filter(diff_lines, lambda l: l LIKE ' %'))::INT AS context_lines
    FROM calls SEMI JOIN runs ON run_id = source_run_id, constants
),
patch_matches AS (
    SELECT call_id, count(*)::INT AS matches,
           bool_or(text IS NOT NULL
                   AND len(list_filter(removed, lambda l: NOT contains(left(text, 50000), l[2:]))) = 0) AS grounded
    FROM patch_parts JOIN run_sources ON run_id = source_run_id LEFT JOIN texts USING (source_path)
    WHERE contains(header, source_path) OR contains(header, split_part(rtrim(source_path, '/'), '/', -1))
    GROUP BY call_id
),
patches AS (
    SELECT *, diff LIKE '--- %' AND contains(diff, chr(10) || '+++ ') AND contains(diff, chr(10) || '@@')
              AND context_lines >= 3 AND len(removed) >= 1 AND coalesce(grounded, false) AS accepted
    FROM patch_parts LEFT JOIN patch_matches USING (call_id)
),

profiles AS (
    SELECT source_run_id AS run_id, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
           count(*) - count(customer_id) AS null_ids, count(*) FILTER (ltv < 0) AS negative_rows,
           max(as_of_date) AS newest_date
    FROM customer_ltv GROUP BY ALL
),
measured AS (
    SELECT runs.*, finding, error, newest_date,
           if(succeeded, coalesce(customers, 0) / coalesce(nullif(expected, 0), 1), 0) AS completeness,
           if(succeeded, coalesce(end_date - newest_date, 999), 999) AS freshness_days,
           if(succeeded, coalesce(null_ids, 0), 0) AS id_nulls,
           if(succeeded, coalesce(row_count - customers, 0), 0) AS id_duplicates,
           if(succeeded, coalesce(negative_rows, 0), 0) AS negatives,
           sign(id_nulls) + sign(id_duplicates) + sign(negatives) AS broken_rules,
           succeeded AND run_id IN (SELECT run_id FROM run_sources)
               AND coalesce(model_verdict = 'FAIL', false) AS semantic_failed
    FROM runs LEFT JOIN profiles USING (run_id) LEFT JOIN reviews USING (run_id)
    LEFT JOIN (SELECT source_run_id AS run_id, count(DISTINCT customer_id) AS expected
               FROM customer_events GROUP BY ALL) USING (run_id)
),
scored AS (
    SELECT *, ((completeness < 0.99)::INT + (freshness_days > 1)::INT + broken_rules)::INT AS failed_checks,
           least(15 * failed_checks + if(succeeded, 0, 25) + if(semantic_failed, 50, 0), 100)::DOUBLE AS score,
           CASE WHEN score >= 30 THEN 'FAIL' WHEN score > 0 THEN 'WARN' ELSE 'PASS' END AS verdict,
           CASE WHEN score >= 80 THEN 'CRITICAL' WHEN score >= 60 THEN 'HIGH' WHEN score >= 30 THEN 'MEDIUM'
                WHEN score > 0 THEN 'LOW' ELSE 'NONE' END AS severity
    FROM measured
),

phases AS (
    UNPIVOT (
        SELECT run_id, job_id, end_time, succeeded, setup_ms AS setup, queue_ms AS queue, execution_ms AS execution,
               if(start_ms > 0, end_ms - start_ms, NULL) AS total
        FROM runs
    ) ON setup, queue, execution, total INTO NAME dimension VALUE value_ms
),
baselines AS (
    SELECT run_id, dimension, job_id, value_ms, len(history)::INT AS history_runs,
           list_median(history) AS median_ms, list_mad(history) AS mad_ms
    FROM (
        SELECT *, (list(value_ms::DOUBLE) FILTER (succeeded) OVER earlier)[-20:] AS history
        FROM phases WHERE value_ms >= 0
        WINDOW earlier AS (
            PARTITION BY job_id, dimension ORDER BY end_time, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    WHERE len(history) >= 5
),
task_runs AS (
    SELECT job_id, run_id, task_key, max(period_end) AS end_time,
           greatest((epoch_us(max(period_end)) - epoch_us(min(period_start))) // 1000, 0) AS duration_ms,
           count(*) FILTER (result_state = 'SUCCESS') > 0 AS succeeded
    FROM run_timeline WHERE task_key IS NOT NULL GROUP BY ALL
),

item_lists AS (
    SELECT source_run_id, json_extract(evidence_json, '$[*]') AS objects
    FROM (SELECT source_run_id, if(json_valid(evidence_json), evidence_json, '[]') AS evidence_json FROM run_reports)
    WHERE len(list_filter(objects, lambda o: json_type(o) IS DISTINCT FROM 'OBJECT')) = 0
),
items AS (
    SELECT source_run_id, position::INT AS position,
           if(json_type(o, 'source') = 'VARCHAR', o ->> 'source', NULL) AS source,
           if(json_type(o, 'metric') = 'VARCHAR', o ->> 'metric', NULL) AS metric,
           if(json_type(o, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), o ->> 'value', NULL)::DOUBLE AS number_value,
           if(json_type(o, 'value') = 'VARCHAR', o ->> 'value', NULL) AS text_value,
           if(json_type(o, 'threshold') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), o ->> 'threshold', NULL)::DOUBLE AS threshold,
           if(json_type(o, 'passed') = 'BOOLEAN', o ->> 'passed', NULL)::BOOLEAN AS passed,
           if(json_type(o, 'finding') = 'VARCHAR', o ->> 'finding', NULL) AS finding,
           coalesce(source IN ('quality_metrics', 'semantic_policy'), false) AS is_check
    FROM (SELECT source_run_id, unnest(objects) AS o, generate_subscripts(objects, 1) AS position FROM item_lists)
),

edits AS MATERIALIZED (
    SELECT request_id, kind, job_id, enabled, received_at, catalog_name,
           regexp_replace(policy_version, padding, '', 'g') AS version,
           coalesce(regexp_full_match(version, version_form), true) AS version_ok,
           left(coalesce(nullif(email, ''), nullif(user_name, ''), 'app-service-principal'), 255) AS actor,
           row_number() OVER (PARTITION BY job_id ORDER BY received_at, request_id) AS step
    FROM (SELECT DISTINCT * FROM console_requests WHERE kind IN ('register', 'update'))
    LEFT JOIN jobs USING (job_id), constants
),
-- Each job's state after each of its edits, taken strictly one at a time. A null state is an unwatched job.
states(job_id, step, reason, was_enabled, enabled, policy_version) AS (
    SELECT job_id, 0::BIGINT, NULL::VARCHAR, NULL::BOOLEAN, enabled, policy_version
    FROM (SELECT DISTINCT job_id FROM edits) FULL JOIN watched_jobs USING (job_id)
    UNION ALL
    SELECT e.job_id, e.step,
           CASE WHEN kind = 'register' THEN
                    CASE WHEN e.job_id IS NULL OR e.job_id <= 0 THEN 'bad_job_id'
                         WHEN NOT version_ok THEN 'bad_version'
                         WHEN catalog_name IS NULL THEN 'no_access' END
                WHEN e.enabled IS NULL AND version IS NULL THEN 'empty_update'
                WHEN s.enabled IS NULL THEN 'not_watched'
                WHEN NOT version_ok THEN 'bad_version'
                WHEN coalesce(e.enabled, s.enabled) AND catalog_name IS NULL THEN 'no_access' END AS refusal,
           s.enabled,
           CASE WHEN refusal IS NOT NULL THEN s.enabled
                WHEN kind = 'register' THEN true ELSE coalesce(e.enabled, s.enabled) END,
           CASE WHEN refusal IS NOT NULL THEN s.policy_version
                WHEN kind = 'register' THEN coalesce(version, '1.1.0') ELSE coalesce(version, s.policy_version) END
    FROM states s JOIN edits e ON e.job_id IS NOT DISTINCT FROM s.job_id AND e.step = s.step + 1
),
outcomes AS (
    SELECT s.*, request_id, kind, received_at, actor, catalog_name,
           CASE WHEN kind = 'register' THEN 'REGISTERED'
                WHEN s.enabled = was_enabled THEN 'POLICY_UPDATED'
                WHEN s.enabled THEN 'ACTIVATED' ELSE 'PAUSED' END AS action
    FROM states s JOIN edits e ON e.job_id IS NOT DISTINCT FROM s.job_id AND e.step = s.step
),

feeds AS MATERIALIZED (
    SELECT DISTINCT w.job_id AS upstream, r.job_id AS downstream
    FROM (SELECT job_id, lower(unnest(output_tables)) AS name FROM job_catalog) w
    JOIN (SELECT job_id, lower(unnest(input_tables)) AS name FROM job_catalog) r USING (name)
    WHERE w.job_id <> r.job_id
),
chains(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT upstream, downstream, 1 FROM feeds
    UNION ALL
    SELECT DISTINCT c.upstream, f.downstream, c.hops + 1
    FROM chains c JOIN feeds f ON f.upstream = c.downstream
    ANTI JOIN recurring.chains known ON known.upstream = c.upstream AND known.downstream = f.downstream
    WHERE c.upstream <> f.downstream
),

formulas AS (
    SELECT source_run_id, count(*) AS telling_rows, count(*) FILTER (abs(ltv - net) <= 0.005) AS net_rows,
           count(*) FILTER (abs(ltv - gross) <= 0.005) AS gross_rows,
           CASE telling_rows WHEN net_rows THEN 'net' WHEN gross_rows THEN 'gross' ELSE 'other' END AS formula
    FROM customer_ltv
    JOIN (SELECT source_run_id, customer_id, sum(amount) AS net, sum(abs(amount)) AS gross
          FROM customer_events WHERE isfinite(amount) GROUP BY ALL) USING (source_run_id, customer_id)
    WHERE isfinite(ltv) AND gross - net > 0.01
    GROUP BY source_run_id
),

missed AS (
    SELECT run_id, job_id, end_time, (epoch_us(stored_cursor.t) - epoch_us(end_time)) // 1000 AS behind_ms,
           (epoch_us(listed_at) - epoch_us(end_time)) // 1000 AS listing_delay_ms
    FROM placed_runs SEMI JOIN active USING (job_id)
    WHERE place <= stored_cursor
      AND run_id NOT IN (SELECT source_run_id FROM analysis_requests UNION SELECT source_run_id FROM run_reports)
),

backfills AS (
    WITH asks AS (FROM console_requests WHERE kind = 'backfill'),
    activations AS (
        SELECT job_id, max(received_at) AS activated_at FROM console_requests
        WHERE kind = 'register' OR (kind = 'update' AND enabled) GROUP BY job_id
    )
    FROM (
        SELECT run_id, job_id, activated_at,
               CASE WHEN end_time > activated_at THEN 'after_activation'
                    WHEN EXISTS (FROM asks a WHERE a.job_id = runs.job_id AND a.source_run_id = run_id) THEN 'named'
                    WHEN EXISTS (FROM asks a WHERE a.job_id = runs.job_id AND a.source_run_id IS NULL
                                 AND a.received_at BETWEEN end_time AND end_time + INTERVAL 24 HOUR) THEN 'last_24h'
               END AS reason
        FROM runs JOIN activations USING (job_id)
        WHERE run_id NOT IN (SELECT source_run_id FROM analysis_requests)
    )
    WHERE reason IS NOT NULL
)
