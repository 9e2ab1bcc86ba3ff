-- The archive that each bulk message's first record names.
SELECT partition_no, offset_no, archive_name
FROM routed_messages
WHERE origin = 'bulk_messages'
