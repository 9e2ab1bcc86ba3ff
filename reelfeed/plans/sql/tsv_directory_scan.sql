-- A file is read once if it is listed, and once if it is a .tsv file directly in the folder.
SELECT file_id, delivery_no, file_path,
    (file_path IN ('fixes.txt', 'extra.ratings.tsv', 'old/title.ratings.tsv'))::INTEGER
        + (ends_with(file_path, '.tsv') AND NOT contains(file_path, '/'))::INTEGER AS times_read,
    times_read * (SELECT count(*) FROM tsv_lines l WHERE l.file_id = f.file_id AND line_text <> '')
        AS records
FROM tsv_files f
WHERE times_read > 0
