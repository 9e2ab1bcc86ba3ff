-- The stated size and the rating records of each live message.
SELECT partition_no, offset_no,
    CASE WHEN json_type(object, '$.batch_size') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'batch_size' AS INTEGER) END AS batch_size,
    CASE WHEN len(list_filter(elements, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0
        THEN list_transform(elements, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {
            'tconst': e ->> 'tconst',
            'averageRating': e ->> 'averageRating',
            'numVotes': e ->> 'numVotes',
            'source_file': e ->> 'source_file'
        } END) END AS records
FROM messages
WHERE origin = 'update_messages'
