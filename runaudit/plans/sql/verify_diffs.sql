SELECT call_id, source_run_id, len(removed)::INT AS removed_lines, context_lines,
       coalesce(matches, 0) AS matching_sources, accepted, if(accepted, left(diff, 20000), '') AS suggested_diff
FROM patches WHERE diff <> ''
