-- Per file, the lines that are blank, short, long, quoted or repeated.
WITH measured AS (
    SELECT *, len(string_split(header_text, chr(9)))::INTEGER AS header_fields,
        len(string_split(nullif(line_text, ''), chr(9))) AS fields
    FROM tsv_files LEFT JOIN tsv_lines USING (file_id)
)
SELECT file_id, file_path, header_fields,
    count(line_no) AS line_count,
    count(*) FILTER (line_text = '') AS blank_lines,
    count(*) FILTER (fields < header_fields) AS short_lines,
    count(*) FILTER (fields > header_fields) AS long_lines,
    count(*) FILTER (regexp_matches(line_text, '(^|\t)"')) AS quoted_lines,
    count(fields) - count(DISTINCT nullif(line_text, '')) AS repeated_lines,
    coalesce(max(length(line_text)), 0)::INTEGER AS longest_line
FROM measured
GROUP BY file_id, file_path, header_fields
