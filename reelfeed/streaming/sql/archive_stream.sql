-- Every bulk message as one line of the archive that its first record names.
SELECT archive_name, regexp_replace(coalesce(payload, ''), '[\r\n]', ' ', 'g') AS line_text
FROM routed_messages
WHERE origin = 'bulk_messages'
