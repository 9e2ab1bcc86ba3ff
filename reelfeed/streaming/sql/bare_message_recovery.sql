-- The bare live messages that have a key, each inside an envelope.
SELECT partition_no, offset_no,
    object ->> 'tconst' AS tconst,
    object ->> 'averageRating' AS averageRating,
    object ->> 'numVotes' AS numVotes,
    object ->> 'source_file' AS source_file,
    '{"batch_size":1,"records":[' || object || ']}' AS payload
FROM messages
WHERE origin = 'update_messages'
    AND (object ->> 'tconst') IS NOT NULL
    AND NOT list_contains(json_keys(object), 'records')
