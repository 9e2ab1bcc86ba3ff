-- The size of each archive once both topics are in it.
SELECT archive_name, count(*) AS lines, sum(length(coalesce(payload, '')))::BIGINT AS chars
FROM routed_messages
WHERE origin IN ('bulk_messages', 'update_messages')
GROUP BY archive_name
