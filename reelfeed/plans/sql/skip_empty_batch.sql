-- The records of the last micro-batch that has any.
SELECT batch_no, tconst, averageRating, numVotes, source_file
FROM live_records
WHERE batch_no = (SELECT max(batch_no) FROM live_records)
