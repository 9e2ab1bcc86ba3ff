-- The absent offsets between neighbouring messages of a partition.
SELECT origin AS topic, partition_no, lag(offset_no) OVER offsets + 1 AS first_missing,
    offset_no - 1 AS last_missing, offset_no - first_missing AS missing,
    lag(sent_at) OVER offsets AS sent_before, sent_at AS sent_after
FROM payloads
WHERE origin IN ('bulk_messages', 'update_messages')
WINDOW offsets AS (PARTITION BY origin, partition_no ORDER BY offset_no)
QUALIFY missing > 0
