-- Per source name and field of the bulk topic: how often the field is present and filled.
WITH objects AS (
    SELECT element, sent_at,
        coalesce(string_split(element ->> 'source_file', '/')[-1], 'unknown_file') AS source_name,
        count(*) OVER (PARTITION BY source_name) AS source_records
    FROM message_elements
    WHERE origin = 'bulk_messages' AND json_type(element) = 'OBJECT'
),
fields AS (
    SELECT *, unnest(json_keys(element)) AS field_name, unnest(element ->> '$.*') AS field_value
    FROM objects
)
SELECT source_name, field_name, source_records, count(*) AS present,
    count(*) FILTER (field_value NOT IN ('', '\N')) AS filled,
    field_name IN ('tconst', 'titleType', 'primaryTitle', 'originalTitle', 'isAdult', 'startYear',
        'endYear', 'runtimeMinutes', 'genres', 'averageRating', 'numVotes', 'source_file')
            AS declared,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM fields
GROUP BY source_name, field_name, source_records
