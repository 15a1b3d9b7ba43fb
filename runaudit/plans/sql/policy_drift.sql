WITH compared AS (
    SELECT source_run_id, policy_version, coalesce(policy_version = setting['version'], false) AS same_version,
           list_distinct([regexp_replace(l, padding, '', 'g') FOR l IN regexp_split_to_array(text, line_end)]) AS today,
           list_distinct([regexp_replace(l, padding, '', 'g')
                          FOR l IN regexp_split_to_array(coalesce(policy_snapshot, ''), line_end)]) AS earlier
    FROM run_reports JOIN policies ON policy_name = 'current' AND policy_hash <> hash, constants
)
SELECT source_run_id, policy_version, same_version,
       array_to_string(list_sort([l FOR l IN today IF l <> '' AND NOT list_contains(earlier, l)]), chr(10)) AS added_lines,
       array_to_string(list_sort([l FOR l IN earlier IF l <> '' AND NOT list_contains(today, l)]), chr(10)) AS removed_lines
FROM compared
