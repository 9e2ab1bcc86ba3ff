-- Every live message, as one line.
SELECT regexp_replace(coalesce(payload, ''), '[\r\n]', ' ', 'g') AS payload
FROM update_messages
