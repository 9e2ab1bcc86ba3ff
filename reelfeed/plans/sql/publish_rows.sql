-- Every record of the drop folders' .tsv files as a bare message, fields in header order.
WITH published AS (
    SELECT file_path, record,
        list_append(list_filter(header, lambda name, place:
            name <> 'source_file' AND list_position(header, name) = place), 'source_file') AS names
    FROM file_maps
    WHERE ends_with(file_path, '.tsv') AND NOT contains(file_path, '/')
)
SELECT file_path AS source_file, map_keys(record) AS field_names, map_values(record)
    AS field_values,
    to_json(map(names, list_transform(names, lambda name: record[name])))::VARCHAR AS payload
FROM published
