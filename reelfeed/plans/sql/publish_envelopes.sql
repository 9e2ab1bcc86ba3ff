-- Each row of the ratings dump with its place in envelopes of 1000 per source.
SELECT count(*) OVER (PARTITION BY source_file, index // 1000)::INTEGER AS batch_size,
    (index % 1000 + 1)::INTEGER AS record_no, tconst, averageRating, numVotes, source_file
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1 AS index
    FROM rating_rows
)
