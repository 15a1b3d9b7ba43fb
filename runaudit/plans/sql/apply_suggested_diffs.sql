WITH hunks AS (
    SELECT call_id, regexp_split_to_array(diff, line_end) AS diff_lines,
           regexp_replace(diff_lines[1][5:], padding, '', 'g') AS source_path,
           list_filter(range(1, len(diff_lines) + 1), lambda n: diff_lines[n] LIKE '@@%') AS marks,
           [l[2:] FOR l IN diff_lines[marks[1] + 1:] IF l[1] IN (' ', '-')] AS old_block,
           [l[2:] FOR l IN diff_lines[marks[1] + 1:] IF l[1] IN (' ', '+')] AS new_block
    FROM calls, constants WHERE diff LIKE '--- %'
), files AS MATERIALIZED (
    SELECT source_path, regexp_split_to_array(text, line_end) AS file_lines FROM texts, constants
), tried AS (
    SELECT *, list_filter(range(1, len(file_lines) + 1), lambda n: file_lines[n:n + len(old_block) - 1] = old_block) AS starts
    FROM hunks LEFT JOIN files USING (source_path)
)
SELECT call_id, source_path,
       CASE WHEN len(marks) <> 1 OR len(old_block) = 0 THEN 'unsupported' WHEN file_lines IS NULL THEN 'no_file'
            WHEN len(starts) = 0 THEN 'conflict' WHEN len(starts) > 1 THEN 'ambiguous' ELSE 'applied' END AS outcome,
       if(outcome = 'applied', starts[1], NULL)::INT AS first_line,
       if(outcome = 'applied', array_to_string(
           file_lines[:first_line - 1] || new_block || file_lines[first_line + len(old_block):], chr(10)
       ), NULL) AS patched_text
FROM tried
