-- Each redelivered file against its path's first delivery, as bags of lines.
WITH redelivered AS (
    SELECT file_id, file_path, first_value(file_id) OVER deliveries AS first_file_id,
        header_text <> first_value(header_text) OVER deliveries AS header_changed
    FROM tsv_files
    WINDOW deliveries AS (PARTITION BY file_path ORDER BY delivery_no)
    QUALIFY file_id <> first_file_id
),
balances AS (
    SELECT r.file_id, sum(CASE WHEN l.file_id = r.file_id THEN 1 ELSE -1 END) AS balance
    FROM redelivered r JOIN tsv_lines l ON l.file_id IN (r.file_id, r.first_file_id)
    GROUP BY r.file_id, line_text
)
SELECT file_id, file_path, first_file_id, header_changed,
    coalesce(sum(balance) FILTER (balance > 0), 0)::BIGINT AS lines_added,
    coalesce(sum(-balance) FILTER (balance < 0), 0)::BIGINT AS lines_removed,
    NOT header_changed AND lines_added = 0 AND lines_removed = 0 AS identical
FROM redelivered LEFT JOIN balances USING (file_id)
GROUP BY file_id, file_path, first_file_id, header_changed
