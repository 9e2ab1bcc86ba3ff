-- The offsets of each partition in each micro-batch, with the batches counted from 0.
SELECT (dense_rank() OVER (ORDER BY batch_no) - 1)::INTEGER AS trigger_no, partition_no,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS messages
FROM update_messages
GROUP BY batch_no, partition_no
