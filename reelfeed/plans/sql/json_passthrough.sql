-- The bulk messages that are JSON objects, each as one line.
SELECT partition_no, offset_no, regexp_replace(object, '[\r\n]', ' ', 'g') AS line_text
FROM messages
WHERE origin = 'bulk_messages' AND object IS NOT NULL
