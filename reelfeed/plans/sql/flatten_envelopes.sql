-- Every record of the ratings archive, with its line and its place in the envelope.
SELECT line_no, record_no, tconst, averageRating, numVotes, source_file
FROM archived_ratings
