-- Only the rows of the last write: the ratings dump.
SELECT tconst, averageRating, numVotes, source_file FROM rating_rows
