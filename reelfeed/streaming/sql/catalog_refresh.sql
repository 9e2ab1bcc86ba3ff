-- The catalog of the last micro-batch that has any record.
WITH completed AS (
    SELECT u.tconst, coalesce(u.rating, b.rating) AS rating, coalesce(u.votes, b.votes) AS votes
    FROM live_records u LEFT JOIN archived_ratings b USING (tconst)
    WHERE u.batch_no = (SELECT max(batch_no) FROM live_records)
)
SELECT t.tconst, primaryTitle, originalTitle, titleType, genres, startYear, runtimeMinutes,
    c.rating AS averageRating, c.votes AS numVotes
FROM archived_titles t LEFT JOIN completed c USING (tconst)
WHERE EXISTS (FROM live_records)
