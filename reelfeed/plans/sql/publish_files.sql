-- Every record of the drop folders' .tsv files, with its place in envelopes of 1000.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS index
    FROM file_maps
    WHERE ends_with(file_path, '.tsv') AND NOT contains(file_path, '/')
)
SELECT file_id, index // 1000 + 1 AS envelope_no, (index % 1000 + 1)::INTEGER AS record_no,
    count(*) OVER (PARTITION BY file_id, index // 1000)::INTEGER AS batch_size,
    file_path AS source_file, list_transform(header, lambda name: record[name]) AS field_values
FROM numbered
