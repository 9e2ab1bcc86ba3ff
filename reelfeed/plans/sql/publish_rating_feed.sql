-- Every record of every delivered ratings file, alone in its envelope.
SELECT 1 AS batch_size, tconst, averageRating, numVotes, source_file
FROM file_records
WHERE source_file = 'title.ratings.tsv'
