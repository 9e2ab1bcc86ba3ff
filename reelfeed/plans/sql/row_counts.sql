-- The number of records in each archive and topic.
SELECT input, (SELECT count(*) FROM envelope_records WHERE origin = input) AS records
FROM (SELECT unnest(['title_archive', 'rating_archive', 'bulk_messages', 'update_messages'])
    AS input)
