-- The messages of both topics by batch and by the first kind that applies.
SELECT origin AS topic, batch_no,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'blank'
        WHEN object IS NULL THEN 'invalid'
        WHEN elements IS NULL AND (object ->> 'tconst') IS NOT NULL THEN 'bare'
        WHEN coalesce(len(elements), 0) = 0 THEN 'no_records'
        WHEN (object -> 'batch_size')::VARCHAR IS DISTINCT FROM len(elements)::VARCHAR
            THEN 'wrong_size'
        ELSE 'ok'
    END AS kind,
    count(*) AS messages,
    coalesce(sum(len(elements)), 0)::BIGINT AS records,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM messages
WHERE origin IN ('bulk_messages', 'update_messages')
GROUP BY topic, batch_no, kind
