-- An entry is loaded from the first delivery that has it, and skipped in all later ones.
WITH decided AS (
    SELECT *, delivery_no = min(delivery_no) OVER (PARTITION BY split_part(file_path, '/', 1))
        AS is_new
    FROM tsv_files
),
stored AS (
    SELECT file_path, count(line_no) AS target_lines,
        coalesce(sum(length(line_text)), 0)::BIGINT AS target_chars
    FROM decided LEFT JOIN tsv_lines USING (file_id)
    WHERE is_new
    GROUP BY file_path
)
SELECT file_id, file_path, CASE WHEN is_new THEN 'loaded' ELSE 'skipped' END AS outcome,
    target_lines, target_chars
FROM decided LEFT JOIN stored USING (file_path)
