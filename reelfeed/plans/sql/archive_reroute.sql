-- One envelope per bulk message and archive that it has records for.
WITH routed AS (
    SELECT *, coalesce(string_split(source_file, '/')[-1], 'unknown_file') || '.json'
        AS archive_name
    FROM bulk_records
    WHERE json_type(element) = 'OBJECT'
),
envelopes AS (
    SELECT partition_no, offset_no, archive_name, count(*)::INTEGER AS batch_size,
        list(tconst ORDER BY record_no) AS tconsts,
        min(record_no) > min(min(record_no)) OVER (PARTITION BY partition_no, offset_no) AS moved,
        json_object('batch_size', count(*), 'records', list(element ORDER BY record_no))::VARCHAR
            AS payload
    FROM routed
    GROUP BY partition_no, offset_no, archive_name
)
-- Spark escapes a character beyond the basic plane as a pair of surrogates.
SELECT * REPLACE (list_reduce(
    regexp_extract_all(payload, '[\x{10000}-\x{10FFFF}]'),
    lambda text, wide: replace(text, wide,
        printf('\u%04X\u%04X', 55232 + (unicode(wide) >> 10), 56320 + (unicode(wide) & 1023))),
    payload) AS payload)
FROM envelopes
