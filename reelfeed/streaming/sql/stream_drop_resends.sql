-- Each distinct update once.
SELECT DISTINCT tconst, averageRating, numVotes, source_file, sent_at
FROM logged_updates
