-- Every record of the live topic with typed numbers.
SELECT partition_no, offset_no, record_no, tconst,
    rating::FLOAT AS averageRating, votes::INTEGER AS numVotes, source_file
FROM live_records
